"""CSV exports read back as written, in their order, and estimated counts near the exact ones."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from lienlens.plans import census, master, reports
from lienlens.sources import tables


@pytest.fixture(params=["sf", "odd"])
def base(request) -> str:
    return request.getfixturevalue(request.param)


def file_rows(folder: str) -> list[dict]:
    """Rows of header CSV files, in the order of the files' names."""
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_raw_census_survives_csv(spark, base):
    back = census.census_csv_roundtrip(spark, base)
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in back.columns]
    back, raw = back.select(texts), tables.census_raw(spark, base).select(texts)
    assert back.exceptAll(raw).count() == raw.exceptAll(back).count() == 0


def test_state_files_hold_the_display_rows_newest_first(spark, base, scratch_dir):
    census.carrier_export(spark, base, scratch_dir)
    shown = {r["DOT #"]: r for r in census.carriers_display(spark, base).collect()}
    newest = {r[0]: r[1] or "" for r in census.recent_carriers(spark, base).groupBy("dot_number").agg(F.max("mcs150_date")).collect()}
    found = []
    for folder in glob.glob(os.path.join(scratch_dir, "carriers_by_state", "sheet=*")):
        rows = file_rows(folder)
        dates = [newest[r["DOT #"]] for r in rows]
        assert rows and dates == sorted(dates, reverse=True)
        assert {r["State"] for r in rows} == {folder.rpartition("=")[2]}
        assert all(r["Legal Name"] == shown[r["DOT #"]]["Legal Name"] for r in rows)
        found += [r["DOT #"] for r in rows]
    assert sorted(found) == sorted(shown)


def test_export_reads_back_as_carriers(spark, base):
    names = {r["DOT #"]: (r["Legal Name"], r["State"]) for r in census.carriers_display(spark, base).collect()}
    rows = census.export_scan(spark, base).collect()
    assert len(rows) == len(names)
    assert {r["dot_number"]: (r["legal_name"], r["phy_state"]) for r in rows} == names


def test_legacy_master_file_is_ordered(spark, base, scratch_dir):
    legacy = master.master_legacy(spark, base).collect()
    master.master_export(spark, base, scratch_dir)
    rows = file_rows(os.path.join(scratch_dir, "master_legacy_csv"))
    key = [c for c in rows[0] if c in legacy[0].asDict()]
    rank = {r["dot_number"]: (r["prio_rank"], r["phy_state"] or "", r["legal_name"] or "", r["dot_number"]) for r in legacy}
    assert len(rank) == len(legacy) == len(rows) and "dot_number" in key
    assert [r["dot_number"] for r in rows] == sorted(rank, key=rank.get)


def test_estimated_carriers_are_near_the_exact_ones(spark, base):
    exact = {r["party"]: r["carriers"] for r in reports.secured_parties(spark, base).groupBy("party").agg(
        F.max("carriers").alias("carriers")).collect()}
    rows = reports.top_parties_approx(spark, base).collect()
    assert {r["party"] for r in rows} == set(exact)
    assert all(r["carriers"] >= 0.92 * exact[r["party"]] for r in rows)
