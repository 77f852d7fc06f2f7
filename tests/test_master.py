"""The master matches its DuckDB statement on the small scale and on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from duck import assert_same_rows
from lienlens.operators.ordering import with_position
from lienlens.plans.common import MASTER_ROWS_SQL, master

COLUMNS = ["dot_number", "legal_name", "phy_state", "search_name", "units", "priority", "prio_rank",
           "ucc_found", "n_filings", "ucc_number", "expires_date_iso", "scraped_at", "notes", "days",
           "phone", "owntruck", "owntract", "owntrail", "mcs150_mileage", "add_date",
           "prior_revoke_flag", "undeliv_phy", "mcs150_date", "crgo_genfreight", "crgo_produce",
           "crgo_coldfood"]
EXTRA = COLUMNS[14:]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_master_rows(spark, request, which):
    base = request.getfixturevalue(which)
    m = master(spark, base, EXTRA).select(*COLUMNS)
    assert_same_rows(m, base, f"SELECT {', '.join(COLUMNS)} FROM ({MASTER_ROWS_SQL})")


def test_master_one_row_per_carrier(spark, odd):
    m = master(spark, odd)
    assert m.count() == m.select("dot_number").distinct().count()


def test_positions_match_a_sorted_list(spark):
    rows = [(i % 7, f"k{i:04d}") for i in range(2000)] + [(None, "knull")]
    df = spark.createDataFrame(rows, "g int, k string").repartition(9)
    order = [F.col("g").asc_nulls_last(), F.col("k")]
    got = [(r.pos, r.k) for r in with_position(df, order).collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert sorted(got) == [(i + 1, r[1]) for i, r in enumerate(want)]
    top = [(r.pos, r.k) for r in with_position(df, order, limit=5).collect()]
    assert sorted(top) == [(i + 1, r[1]) for i, r in enumerate(want[:5])]
