"""Publishing a master version: readers switch at once and a failed publish changes nothing."""

from __future__ import annotations

import os

import pytest

from duck import assert_same_rows
from lienlens.plans import publish, reports
from lienlens.plans.common import master
from lienlens.sources import tables


def test_publish_switches_and_survives_a_failed_write(spark, sf, scratch_dir):
    root = os.path.join(scratch_dir, "published")
    counts = publish.master_publish(spark, sf, root)
    assert_same_rows(counts, sf, reports.PRIORITY_COUNTS_SQL)
    first = publish.current_version(spark, root)
    n_master = spark.table("master").count()
    assert n_master == spark.table("master").select("dot_number").distinct().count()

    def broken(written_master, written_filings):
        raise RuntimeError("aggregate failed")

    with pytest.raises(RuntimeError):
        publish.publish(spark, master(spark, sf, full=True, as_of=None),
                        tables.ucc_filings(spark, sf), root, broken)
    # No marker for the broken version: readers and views stay on the first one.
    assert publish.current_version(spark, root) == first
    assert spark.table("master").count() == n_master
    assert publish.read_published(spark, root, "master").count() == n_master

    publish.master_publish(spark, sf, root)
    assert publish.current_version(spark, root) > first
    assert spark.table("ucc_filings").count() == tables.ucc_filings(spark, sf).count()
    assert_same_rows(spark.table("secured_parties"), sf, reports.SECURED_PARTIES_SQL)


def test_views_switch_together_at_the_commit(spark, sf, scratch_dir, monkeypatch):
    root = os.path.join(scratch_dir, "published")
    m, filings = master(spark, sf, full=True, as_of=None), tables.ucc_filings(spark, sf)
    publish.publish(spark, m, filings, root, publish.serving_aggregates)
    before = {name: spark.table(name).count() for name in ("master", "ucc_filings", "secured_parties")}

    def stop(*_):
        raise RuntimeError("stopped")

    smaller = m.where("phy_state = 'FL'"), filings.where("state_registry = 'FL'")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publish, "_commit", stop)  # all tables are written, none is committed
        publish.publish(spark, *smaller, root, publish.serving_aggregates)
    assert {name: spark.table(name).count() for name in before} == before

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(publish, "_define_view", stop)  # committed, but stopped right after
        publish.publish(spark, *smaller, root, publish.serving_aggregates)
    after = {name: spark.table(name).count() for name in before}
    assert after["master"] == smaller[0].count() < before["master"]
    assert after["ucc_filings"] == smaller[1].count() < before["ucc_filings"]
    assert after["secured_parties"] < before["secured_parties"]


def test_publish_drops_repeated_keys(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "published")
    m = master(spark, odd, full=True, as_of=None)
    doubled = m.unionByName(m)
    filings = tables.ucc_filings(spark, odd)
    publish.publish(spark, doubled, filings.unionByName(filings), root, publish.serving_aggregates)
    got = publish.read_published(spark, root, "master")
    assert got.count() == m.count() == got.select("dot_number").distinct().count()
    assert publish.read_published(spark, root, "ucc_filings").count() == filings.count()


def test_load_manifest_counts_nulls_apart_from_empty_text(spark, odd):
    from duck import duck_rows
    got = {(r["table"], r["column"]): (r["rows"], r["nulls"], r["empties"])
           for r in publish.jdbc_bulk_load(spark, odd).collect()}
    cols = [c for c, t in tables.ucc_filings(spark, odd).dtypes if t == "string"]
    sql = " UNION ALL ".join(
        f"SELECT '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL), "
        f"count(*) FILTER (WHERE {c} = '') FROM ucc_filings" for c in cols)
    _, want = duck_rows(odd, sql)
    for c, rows, nulls, empties in want:
        assert got[("ucc_filings", c)] == (rows, nulls, empties)
    assert {t for t, _ in got} == {"maestro", "ucc_filings"}
