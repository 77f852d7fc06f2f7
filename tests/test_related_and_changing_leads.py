"""Related carriers, windows of leads, checked pulls and daily scores. All carriers are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lienlens.operators.changes import lead_windows
from lienlens.plans import scoring, serving
from lienlens.plans.census_gate import accepted_pull, check_pulls
from lienlens.plans.identity import related_carriers
from lienlens.plans.publish import read_published
from lienlens.schema import CENSUS_COLUMNS, CENSUS_SCHEMA


def test_long_chain_and_a_phone_of_thousands_are_groups(spark):
    chain = [(f"{k:05}", None, f"{k - 1:05}" if k else None) for k in range(300)]  # each names the number before it
    shared = [(f"9{k:05}", "1-305-555-0100" if k % 2 else "(305) 555-0100", " ") for k in range(3000)]
    alone = [("80000", "555-0100", ""), ("80001", "555-0100", None), ("80002", None, None)]
    rows = spark.createDataFrame(chain + shared + alone, "dot_number string, phone string, prior_revoke_dot_number string")
    groups = {r.component: r.n for r in related_carriers(rows).groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert groups == {"00000": 300, "900000": 3000}


def test_windows_pass_a_missing_week_and_end_at_a_change(spark):
    weeks = [dt.date(2027, 1, 1) + dt.timedelta(7 * k) for k in range(6)]
    priorities = {"gap": ["P1", None, "P1", "P4", "P1", "P1"], "open": [None, "P2b", "P2c", None, "P2c", None]}
    rows = [(key, week, p) for key, by_week in priorities.items() for week, p in zip(weeks, by_week) if p] * 2
    found = lead_windows(spark.createDataFrame(rows, "dot_number string, snapshot_date date, priority string"))
    assert sorted(map(tuple, found.collect())) == [
        ("gap", weeks[0], weeks[2], "P1", "P4", 21, True), ("gap", weeks[4], weeks[5], "P1", None, 7, False),
        ("open", weeks[1], weeks[1], "P2b", "P2c", 7, False), ("open", weeks[2], weeks[4], "P2c", None, 14, False)]


def pull(spark, rows):
    return spark.createDataFrame([tuple(dict(zip(("dot_number", "mcs150_date"), row)).get(c) for c in CENSUS_COLUMNS) for row in rows],
                                 CENSUS_SCHEMA)


def test_junk_dates_do_not_reach_the_merge_or_the_watermark(spark, scratch_dir):
    state = spark.createDataFrame([("20261101", "x", 3)], "last_max_date string, last_pull_at string, total_rows long")
    full, delta = pull(spark, [("1", "20260101"), ("A", None)]), pull(spark, [("1", " 20261201 "), ("2", "20991231"), ("3", "20241399")])
    check_pulls(full, delta, state, scratch_dir)
    assert [r.dot_number for r in accepted_pull(spark, scratch_dir, "full").collect()] == ["1"]
    assert [tuple(r)[0] for r in accepted_pull(spark, scratch_dir, "delta").select("mcs150_date").collect()] == [" 20261201 "]
    assert spark.read.parquet(os.path.join(scratch_dir, "pull_state")).first()["last_max_date"] == "20261201"


def test_scoring_what_is_due_equals_scoring_everything(spark, sf):
    today = scoring.score_carriers(spark, sf, "2027-01-01").checkpoint()
    before = {r.dot_number: r.priority for r in today.collect()}
    for later in ("2027-01-02", "2027-03-15"):
        due = {r.dot_number: r.priority for r in scoring.rescore_due(today, later).collect()}
        assert 0 < len(due) < len(before) / 2
        assert before | due == {r.dot_number: r.priority for r in scoring.score_carriers(spark, sf, later).collect()}


def test_failed_refresh_leaves_all_serving_tables(spark, sf, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "serving")
    count = serving.serving_refresh(spark, sf, root).count()
    whole = serving.serving_tables

    def broken(*args):
        frames = whole(*args)
        return frames | {"scraper_status": frames["scraper_status"].withColumn("found", F.raise_error(F.lit("cut off")).cast("long"))}

    monkeypatch.setattr(serving, "serving_tables", broken)
    with pytest.raises(Exception, match="cut off"):
        serving.serving_refresh(spark, sf, root)
    assert serving.serving_rows(spark, root).count() == count
    assert read_published(spark, root, "top_parties").count() > 0
