"""Checks census pulls before they are merged, and keeps rows that would spoil keys or the watermark apart.

One pass over both pulls writes every row whole into one table, in a folder of its own for each pull and
outcome. The merge reads only the accepted folders, and the watermark comes from the accepted rows of
the incremental pull, so a junk date in the future cannot stall later pulls.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.text import py_strip
from lienlens.operators.census import new_watermark
from lienlens.operators.master import AS_OF
from lienlens.plans.common import sql_strip
from lienlens.schema import CENSUS_COLUMNS
from lienlens.session import new_work_dir
from lienlens.sources import tables

CHECKED, WATERMARK = "checked", "pull_state"
SCHEMA = ", ".join(f"`{c}` string" for c in (*CENSUS_COLUMNS, "reason", "outcome", "source"))


def quarantine_reason(as_of: dt.date | str = AS_OF) -> Column:
    """'key', 'date' or 'future', the first that applies to a raw census row; NULL for an accepted one."""
    text = py_strip("mcs150_date")
    form = F.try_to_date(F.when(text.rlike("^[0-9]{8}"), F.substring(text, 1, 8)), "yyyyMMdd")
    return (F.when(~py_strip("dot_number").rlike("^[0-9]+$"), "key")
            .when((text != "") & form.isNull(), "date")
            .when(form > F.lit(str(as_of)).cast("date"), "future"))


def check_pulls(full: DataFrame, delta: DataFrame, state: DataFrame, root: str, as_of: dt.date | str = AS_OF) -> None:
    """Writes the checked rows of both pulls, then the watermark that the accepted ones give."""
    rows = full.withColumn("source", F.lit("full")).unionByName(delta.withColumn("source", F.lit("delta")))
    rows = rows.withColumn("reason", quarantine_reason(as_of))
    rows.withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")).write.mode(
        "errorifexists").partitionBy("outcome", "source").parquet(os.path.join(root, CHECKED))
    accepted = accepted_pull(full.sparkSession, root, "delta").withColumn("mcs150_date", F.substring(py_strip("mcs150_date"), 1, 8))
    new_watermark(accepted, state).coalesce(1).write.parquet(os.path.join(root, WATERMARK))


def checked_rows(spark: SparkSession, root: str) -> DataFrame:
    """All checked rows, whole, with source, outcome and reason."""
    return spark.read.schema(SCHEMA).parquet(os.path.join(root, CHECKED))


def accepted_pull(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Accepted rows of the 'full' or the 'delta' pull, as delivered; only their folder is read."""
    return checked_rows(spark, root).where((F.col("outcome") == "accepted") & (F.col("source") == source)).select(*CENSUS_COLUMNS)


def census_gate(spark: SparkSession, base_dir: str, as_of: dt.date | str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Checks both pulls and returns each row's key and form date with the reason it was held back for."""
    root = os.path.join(out_dir or new_work_dir(spark, "census_gate"), "gate")
    check_pulls(tables.census_raw(spark, base_dir), tables.census_delta(spark, base_dir), tables.pull_state(spark, base_dir),
                root, as_of)
    return checked_rows(spark, root).select("source", "dot_number", "mcs150_date", "reason")


_FORM = sql_strip("mcs150_date")
_DATE = f"CASE WHEN regexp_matches({_FORM}, '^[0-9]{{8}}') THEN TRY_CAST(try_strptime({_FORM}[1:8], '%Y%m%d') AS DATE) END"
CHECKED_ROWS_SQL = " UNION ALL ".join(f"""
SELECT '{source}' AS source, dot_number, mcs150_date,
       CASE WHEN NOT regexp_full_match({sql_strip('dot_number')}, '[0-9]+') THEN 'key'
            WHEN {_FORM} <> '' AND {_DATE} IS NULL THEN 'date' WHEN {_DATE} > DATE '2027-01-01' THEN 'future' END AS reason
FROM {table}""" for source, table in (("full", "census_raw"), ("delta", "census_delta")))
