"""Master jobs: build and publish the master, its status columns, live days,
representative filings and counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.dates import mdy_to_date
from lienlens.functions.priority import priority_rank as rank_of
from lienlens.operators import master as om
from lienlens.plans.common import MASTER_ROWS_SQL, master, sql_mdy, sql_strip
from lienlens.session import new_work_dir
from lienlens.sources import tables

MASTER_BUILD_COLUMNS = [
    "dot_number", "legal_name", "phy_state", "search_name", "units", "priority", "prio_rank",
    "ucc_found", "n_filings", "ucc_number", "expires_date_iso", "scraped_at",
]


def write_master(m: DataFrame, path: str) -> None:
    """Write the master partitioned by state (a state filter then reads one folder)."""
    m.write.mode("overwrite").partitionBy("phy_state").parquet(path)


def master_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the full 162-column master, write it partitioned by state and read it back."""
    path = out_dir or os.path.join(new_work_dir(spark, "master"), "master")
    write_master(master(spark, base_dir, full=True, as_of=None), path)
    return spark.read.parquet(path).select(*MASTER_BUILD_COLUMNS)


def master_status(spark: SparkSession, base_dir: str,
                  covered: tuple[str, ...] = om.COVERED_REGISTRIES) -> DataFrame:
    return master(spark, base_dir, covered=covered, as_of=None).select(
        "dot_number", "priority", "ucc_found", "notes")


def master_live(spark: SparkSession, base_dir: str, as_of: dt.date | str = om.AS_OF) -> DataFrame:
    return master(spark, base_dir, as_of=as_of).select("dot_number", "priority", "expires_date_iso", "days")


def representative_filing(spark: SparkSession, base_dir: str) -> DataFrame:
    return om.representative_filing(tables.ucc_filings(spark, base_dir))


def representative_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return om.representative_legacy(tables.ucc_filings(spark, base_dir))


def filing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return om.filing_counts(tables.ucc_filings(spark, base_dir))


def priority_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every distinct priority label stored in the lookup log."""
    labels = tables.scrape_log(spark, base_dir).select("priority").distinct()
    return labels.select("priority", rank_of("priority").alias("prio_rank"))


def type_expiry_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    f = tables.ucc_filings(spark, base_dir)
    return f.select("id", "expires_date", mdy_to_date("expires_date").alias("expires_iso"))


def days_to_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from the lookup's UTC date to expiry, recomputed for stored liens."""
    from lienlens.functions.dates import expiry_to_date, utc_date_of
    f = om.matched(tables.ucc_filings(spark, base_dir))
    return f.select("id", F.date_diff(expiry_to_date("expires_date", "state_registry"),
                                      utc_date_of("scraped_at")).cast("int").alias("days"))


# ------------------------------------------------------------------ legacy master


def legacy_display(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier display values under carrier column names (what the per-state export holds)."""
    from lienlens.plans.census import EXPORT_HEADER_MAP, carriers_display_frame
    disp = carriers_display_frame(tables.census_raw(spark, base_dir))
    return disp.select(*[F.col(f"`{h}`").alias(c) for h, c in EXPORT_HEADER_MAP.items()])


def master_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27-column legacy master with its legacy rank."""
    return om.build_master_legacy(legacy_display(spark, base_dir), tables.scrape_log(spark, base_dir),
                                  tables.ucc_filings(spark, base_dir))


LEGACY_EXPORT_ORDER = ["prio_rank", "phy_state", "legal_name", "dot_number"]


def master_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the legacy master as header CSV ordered by legacy rank, state and name.

    Rows are range-partitioned on the sort key and sorted within each task, so
    the part files, taken in name order, hold one global order without a
    single-task sort. Read back, each row carries its file and line position.
    """
    root = out_dir or new_work_dir(spark, "master_export")
    path = os.path.join(root, "master_legacy_csv")
    legacy = master_legacy(spark, base_dir)
    order = [F.col(c) for c in LEGACY_EXPORT_ORDER]
    (legacy.repartitionByRange(*order).sortWithinPartitions(*order)
     .select(*om.LEGACY_COLUMNS)
     .write.mode("overwrite").option("header", True).option("escape", '"').csv(path))
    schema = ", ".join(f"`{c}` string" for c in om.LEGACY_COLUMNS)
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .schema(schema).csv(path)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the master jobs over the landed tables.

_ST = sql_strip("filing_status")

MASTER_BUILD_SQL = f"SELECT {', '.join(MASTER_BUILD_COLUMNS)} FROM ({MASTER_ROWS_SQL})"

MASTER_STATUS_SQL = f"SELECT dot_number, priority, ucc_found, notes FROM ({MASTER_ROWS_SQL})"

MASTER_LIVE_SQL = f"SELECT dot_number, priority, expires_date_iso, days FROM ({MASTER_ROWS_SQL})"

REPRESENTATIVE_FILING_SQL = f"""
SELECT dot_number, id, tier FROM (
  SELECT *, row_number() OVER (PARTITION BY dot_number ORDER BY tier,
      CASE tier WHEN 0 THEN days_to_expiry WHEN 2 THEN -days_to_expiry END NULLS LAST, id) AS rn
  FROM (SELECT *, CAST(CASE WHEN lower({_ST}) IN ('filed', 'active') AND days_to_expiry IS NOT NULL THEN 0
                            WHEN lower({_ST}) IN ('filed', 'active') THEN 1 ELSE 2 END AS INTEGER) AS tier
        FROM ucc_filings WHERE match_found = 1))
WHERE rn = 1
"""

LEGACY_REPRESENTATIVE_SQL = f"""
SELECT dot_number, id FROM (
  SELECT dot_number, id, row_number() OVER (PARTITION BY dot_number
      ORDER BY CASE WHEN lower({_ST}) = 'filed' THEN 0 ELSE 1 END, id) AS rn
  FROM ucc_filings WHERE match_found = 1)
WHERE rn = 1
"""

FILING_COUNTS_SQL = f"""
SELECT dot_number, CAST(count(*) AS INTEGER) AS n_filings,
       CAST(count(*) FILTER (WHERE lower({_ST}) = 'filed') AS INTEGER) AS n_filed,
       CAST(count(*) FILTER (WHERE lower({_ST}) = 'lapsed') AS INTEGER) AS n_lapsed
FROM ucc_filings WHERE match_found = 1 GROUP BY dot_number
"""

PRIORITY_RANKS_SQL = """
SELECT priority, CAST(CASE priority WHEN 'P1' THEN 0 WHEN 'P2b' THEN 1 WHEN 'P2c' THEN 2
       WHEN 'P2a' THEN 3 WHEN 'P3' THEN 4 WHEN 'P4' THEN 5 ELSE 9 END AS SMALLINT) AS prio_rank
FROM (SELECT DISTINCT priority FROM scrape_log)
"""

EXPIRY_DATES_SQL = f"SELECT id, expires_date, {sql_mdy('expires_date')} AS expires_iso FROM ucc_filings"


def _expiry_date_sql(x: str) -> str:
    s = sql_strip(x)
    fl = (f"coalesce(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') "
          f"THEN TRY_CAST(try_strptime({s}, '%Y%m%d') AS DATE) END, "
          f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
          f"THEN TRY_CAST(try_strptime({s}, '%m-%d-%Y') AS DATE) END, "
          f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
          f"THEN TRY_CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")
    return f"coalesce({sql_mdy(x)}, CASE WHEN state_registry = 'FL' THEN {fl} END)"


DAYS_TO_EXPIRY_SQL = f"""
SELECT id, CAST(date_diff('day', CASE WHEN regexp_full_match(scraped_at[1:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                      THEN TRY_CAST(scraped_at[1:10] AS DATE) END,
                          {_expiry_date_sql('expires_date')}) AS INTEGER) AS days
FROM ucc_filings WHERE match_found = 1
"""
