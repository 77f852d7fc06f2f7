"""The census stream resumes after a stop, and folding its log changes no carrier."""

import os

import pytest

from lienlens.schema import CENSUS_COLUMNS, CENSUS_SCHEMA
from lienlens.streaming.census import current_carriers, fold_updates, init_store, start_census_stream


def pull(spark, rows):
    """Made-up census rows from (key, name, form date)."""
    values = [{"dot_number": key, "legal_name": name, "mcs150_date": date, "phy_state": "FL", "status_code": "A"}
              for key, name, date in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in CENSUS_COLUMNS) for v in values], CENSUS_SCHEMA)


@pytest.mark.parametrize("fold_every", [1, 2, 50])
def test_restarts_and_folds_keep_the_newest_form(spark, scratch_dir, fold_every):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    init_store(pull(spark, [("1", "A", "20260101"), ("2", "B", "20260101"), ("3", "C", "20260101")]), store)
    steps = [
        ([("1", "A2", "20260301"), ("4", "D", "20260101")], {"1": "A2", "2": "B", "3": "C", "4": "D"}),
        # An older form loses to a newer one of an earlier batch, but replaces a row of the full pull.
        ([("1", "A1", "20260201"), ("2", "B0", "20250101")], {"1": "A2", "2": "B0", "3": "C", "4": "D"}),
        ([("4", "D2", "20260101"), ("3", "C2", None)], {"1": "A2", "2": "B0", "3": "C2", "4": "D2"}),
    ]
    for step, (rows, want) in enumerate(steps):
        pull(spark, rows).coalesce(1).write.parquet(os.path.join(landing, f"part-{step}"))
        start_census_stream(spark, os.path.join(landing, "*"), store, fold_every=fold_every).awaitTermination()
        assert {r["dot_number"]: r["legal_name"] for r in current_carriers(spark, store).collect()} == want
    fold_updates(spark, store)
    assert {r["dot_number"]: r["legal_name"] for r in current_carriers(spark, store).collect()} == want
