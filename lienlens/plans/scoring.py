"""Scoring of all carriers at once: from their stored liens as of a day, and from the bulk registry extract.

Priorities are frozen when a carrier is looked up, but days go by. :func:`score_carriers` keeps what a
priority depends on (active liens, the soonest expiry) with the day on which it will next change. A
daily run then reads only the carriers that are due (:func:`rescore_due`) and gives what scoring all
of them would give.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.dates import mdy_to_date
from lienlens.functions.priority import (
    NO_DATA, P2B_MAX_DAYS, P2C_MAX_DAYS, P3_MAX_DAYS, is_active, priority_from_counts,
)
from lienlens.functions.text import match_key, py_strip, split_last
from lienlens.operators.census import active_raw, latest_typed
from lienlens.operators.master import AS_OF, matched
from lienlens.operators.registry import _as_list
from lienlens.plans.common import MASTER_ROWS_SQL, master, sql_active_raw, sql_latest, sql_mdy, sql_name, sql_strip
from lienlens.session import new_work_dir
from lienlens.sources import tables

KEY = "dot_number"
SCORES = "carrier_scores"


def _days_left(as_of: dt.date | str) -> Column:
    """Days of the least active lien; undated liens keep the days they had at lookup."""
    return F.least(F.date_diff("expires", F.lit(str(as_of)).cast("date")), "frozen_days").cast("int")


def _scored(carriers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Sets priority and due (the next day on which it changes) of carriers that are scored from their liens."""
    days, today = _days_left(as_of), F.lit(str(as_of)).cast("date")
    priority = F.when(F.col("n_active").isNotNull(), priority_from_counts(F.lit(1), F.col("n_active"), days))
    turns = [F.date_sub("expires", limit) for limit in (P3_MAX_DAYS, P2C_MAX_DAYS, P2B_MAX_DAYS)]
    # A lien without a date that has fewer days already decides, whatever the dated ones do.
    changes = [F.when((turn > today) & (F.coalesce("frozen_days", F.lit(limit + 1)) > limit), turn)
               for turn, limit in zip(turns, (P3_MAX_DAYS, P2C_MAX_DAYS, P2B_MAX_DAYS))]
    return carriers.withColumns({"priority": F.coalesce(priority, "old_priority"), "due": F.least(*changes)})


def score_carriers(spark: SparkSession, base_dir: str, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every carrier of the master with old_priority, priority, due, and the lien values that decide them.

    Carriers found with liens are scored from all their liens; the others keep their priority.
    """
    active, expires = is_active("filing_status"), mdy_to_date("expires_date")
    liens = matched(tables.ucc_filings(spark, base_dir)).groupBy(KEY).agg(
        F.count_if(active).alias("n_active"), F.min(F.when(active, expires)).alias("expires"),
        F.min(F.when(active & expires.isNull(), F.col("days_to_expiry"))).alias("frozen_days"))
    found = tables.scrape_log(spark, base_dir).where("status = 'found'").select(KEY).join(liens, KEY)
    rows = master(spark, base_dir, as_of=None).select(KEY, F.col("priority").alias("old_priority"))
    return _scored(rows.join(found, KEY, "left"), as_of)


def rescore_due(scores: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The carriers of stored scores whose priority has changed by `as_of`, scored anew.

    The bound on `due` reaches the scan, and scores are stored in its order, so the rest is not read.
    """
    return _scored(scores.where(F.col("due") <= F.lit(str(as_of)).cast("date")), as_of)


def write_scores(scores: DataFrame, path: str) -> None:
    scores.repartitionByRange("due", KEY).sortWithinPartitions("due").write.mode("errorifexists").parquet(path)


def refreshed_priorities(scores: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    return scores.select(KEY, "old_priority", "priority", _days_left(as_of).alias("min_days"),
                         (F.col("priority") != F.col("old_priority")).alias("changed"))


def priority_refresh(spark: SparkSession, base_dir: str, as_of: dt.date | str = AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Scores all carriers as of a day and stores the scores for the daily runs that follow; the log and the liens stay."""
    path = os.path.join(out_dir or new_work_dir(spark, "priority_refresh"), SCORES)
    write_scores(score_carriers(spark, base_dir, as_of), path)
    return refreshed_priorities(spark.read.parquet(path), as_of)


def bulk_lead_scoring(spark: SparkSession, base_dir: str, state: str = "CA", as_of: dt.date | str = AS_OF) -> DataFrame:
    """Every carrier of a state scored from the complete bulk extract, linked by normalized debtor name.

    Liens are summed up by name before carriers are joined, so a name that many carriers and many liens
    share costs one row for each carrier. A carrier without a usable name is not known to be free.
    """
    carriers = latest_typed(active_raw(tables.census_raw(spark, base_dir), [state]), ["legal_name"]).select(
        KEY, match_key("legal_name").alias("key"))
    days = F.date_diff(mdy_to_date("lapse_date"), F.lit(str(as_of)).cast("date"))
    party = F.get(_as_list(F.col("sec_party")), 0)
    titles = tables.lien_extract(spark, base_dir).select(
        "record_num", is_active("status").alias("active"), days.alias("days"), party.alias("party"),
        F.explode(_as_list(F.col("title"))).alias("title"))
    liens = titles.select("record_num", "active", "days", "party", match_key(split_last("title")[0]).alias("key"))
    soonest = F.min(F.when(F.col("active") & F.col("days").isNotNull(), F.struct("days", "record_num", "party")))
    names = liens.where("key <> ''").distinct().groupBy("key").agg(
        F.count("*").alias("n_liens"), F.count_if("active").alias("n_active"), soonest.alias("lien"))
    priority = priority_from_counts(F.col("n_liens"), F.col("n_active"), F.col("lien.days"))
    return carriers.join(names, "key", "left").select(
        KEY, F.when(F.col("key") == "", NO_DATA).otherwise(priority).alias("priority"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_liens", "n_active")],
        F.col("lien.days").cast("int").alias("min_days"), "lien.record_num", "lien.party")


# ---------------------------------------------------------------- DuckDB statements

def _bands(days: str) -> str:
    return (f"WHEN {days} IS NULL THEN 'P4' WHEN {days} <= 30 THEN 'P2b' WHEN {days} <= 60 THEN 'P2c' "
            f"WHEN {days} <= 365 THEN 'P3' ELSE 'P4' END")


_ACTIVE = "coalesce(lower({}) IN ('filed', 'active'), false)"
REFRESHED_PRIORITIES_SQL = f"""
WITH l AS (SELECT dot_number, {_ACTIVE.format(sql_strip('filing_status'))} AS active,
                  coalesce(date_diff('day', DATE '2027-01-01', {sql_mdy('expires_date')}), days_to_expiry) AS days
           FROM ucc_filings WHERE match_found = 1),
g AS (SELECT dot_number, bool_or(active) AS active, CAST(min(days) FILTER (WHERE active) AS INTEGER) AS d
      FROM l WHERE dot_number IN (SELECT dot_number FROM scrape_log WHERE status = 'found') GROUP BY dot_number),
p AS (SELECT m.dot_number, m.priority AS old_priority, g.d AS min_days,
             CASE WHEN g.dot_number IS NULL THEN m.priority WHEN NOT active THEN 'P2a' {_bands('d')} AS priority
      FROM ({MASTER_ROWS_SQL}) m LEFT JOIN g USING (dot_number))
SELECT dot_number, old_priority, priority, min_days, priority <> old_priority AS changed FROM p
"""


def _items_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN []::VARCHAR[] WHEN starts_with(ltrim({x}), '[') AND json_valid({x}) "
            f"AND json_type({x}) = 'ARRAY' THEN CAST({x} AS JSON)::VARCHAR[] ELSE [{x}] END")


def _name_key_sql(x: str) -> str:
    return f"coalesce(trim(regexp_replace(upper({x}), '[^A-Z0-9]+', ' ', 'g')), '')"


BULK_SCORES_SQL = f"""
WITH c AS (SELECT dot_number, {_name_key_sql(sql_name('legal_name'))} AS key
           FROM ({sql_latest(sql_active_raw('census_raw', ('CA',)))})),
t AS (SELECT record_num, {_ACTIVE.format(sql_strip('status'))} AS active, ({_items_sql('sec_party')})[1] AS party,
             date_diff('day', DATE '2027-01-01', {sql_mdy('lapse_date')}) AS days, unnest({_items_sql('title')}) AS title
      FROM lien_extract),
k AS (SELECT DISTINCT record_num, active, party, days,
             {_name_key_sql("regexp_replace(title, '(?s)^(.*) - .*$', '\\1')")} AS key FROM t),
g AS (SELECT c.dot_number, c.key, count(k.record_num) AS n_liens, count(*) FILTER (WHERE active) AS n_active,
             min((days, record_num, party)) FILTER (WHERE active AND days IS NOT NULL) AS s
      FROM c LEFT JOIN k ON k.key = c.key AND c.key <> '' GROUP BY c.dot_number, c.key)
SELECT dot_number, CASE WHEN key = '' THEN 'Sin datos' WHEN n_liens = 0 THEN 'P1' WHEN n_active = 0 THEN 'P2a'
                        {_bands('s[1]')} AS priority,
       n_liens, n_active, CAST(s[1] AS INTEGER) AS min_days, s[2] AS record_num, s[3] AS party
FROM g
"""
