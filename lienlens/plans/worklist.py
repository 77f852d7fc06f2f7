"""Work lists for registry lookups: who still needs a lookup, a retry or a
refresh, the next batch to look up, and progress per state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.numbers import pct_half_even
from lienlens.functions.text import py_strip
from lienlens.operators.census import active_raw, latest_raw, latest_typed
from lienlens.operators.ordering import with_position
from lienlens.plans.common import carriers, sql_active_raw, sql_carriers, sql_latest, sql_strip
from lienlens.sources import tables

DEFAULT_STATE = "CA"
RUN_AS_OF = "2027-01-01T00:00:00Z"
SECONDS_APART = {"FL": 1.0, "CA": 2.5}  # permitted pace of each registry that can be asked
REASONS = ("expiring", "failed", "new", "stale")


def state_carriers(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE,
                   columns: list[str] | None = None) -> DataFrame:
    """A state's active, named carriers, one per carrier."""
    raw = tables.census_raw(spark, base_dir)
    return latest_typed(active_raw(raw, [state]), columns or [])


def _cutoff(as_of: str, days: int) -> F.Column:
    return F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))


def pending_backfill(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Carriers of a state never looked up."""
    c = state_carriers(spark, base_dir, state)
    return c.join(tables.scrape_log(spark, base_dir), "dot_number", "left_anti").select("dot_number")


def pending_retry(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Carriers of a state whose last lookup failed."""
    c = state_carriers(spark, base_dir, state)
    errors = tables.scrape_log(spark, base_dir).where(F.col("status") == "error")
    return c.join(errors, "dot_number", "left_semi").select("dot_number")


def pending_watchlist(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Carriers with a lien expiring within 60 days in this registry, plus never searched."""
    c = state_carriers(spark, base_dir, state)
    urgent = tables.ucc_filings(spark, base_dir).where(
        (F.col("state_registry") == state) & F.col("alert_priority").isin("P2b", "P2c")).select(
        "dot_number").distinct().withColumn("_urgent", F.lit(True))
    logged = tables.scrape_log(spark, base_dir).select("dot_number", F.lit(True).alias("_logged"))
    j = c.join(urgent, "dot_number", "left").join(logged, "dot_number", "left")
    return j.where(F.col("_urgent").isNotNull() | F.col("_logged").isNull()).select("dot_number")


def pending_stale(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE, days: int = 30,
                  as_of: str = RUN_AS_OF) -> DataFrame:
    """Carriers last looked up more than ``days`` before ``as_of`` (0 turns it off)."""
    c = state_carriers(spark, base_dir, state)
    if days <= 0:
        return c.select("dot_number").where(F.lit(False))
    log = tables.scrape_log(spark, base_dir)
    stale = log.where(F.try_to_timestamp("scraped_at") < _cutoff(as_of, days))
    return c.join(stale, "dot_number", "left_semi").select("dot_number")


def completed_keys(spark: SparkSession, base_dir: str, retry_errors: bool = False,
                   refresh_days: int = 0, as_of: str = RUN_AS_OF) -> DataFrame:
    """Carriers whose lookup is finished: logged or landed, minus retries and stale ones."""
    log = tables.scrape_log(spark, base_dir)
    landed = tables.registry_responses(spark, base_dir).select("dot_number")
    done = log.select("dot_number").union(landed).distinct()
    if retry_errors:
        done = done.join(log.where(F.col("status") == "error"), "dot_number", "left_anti")
    if refresh_days > 0:
        stale = log.where(F.try_to_timestamp("scraped_at") < _cutoff(as_of, refresh_days))
        done = done.join(stale, "dot_number", "left_anti")
    return done.select("dot_number")


def next_lookup_batch(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE,
                      n: int = 500) -> DataFrame:
    """The next ``n`` pending carriers, newest census form first (limit after removing done ones)."""
    raw = tables.census_raw(spark, base_dir)
    rows = latest_raw(active_raw(raw, [state]), ["legal_name", "mcs150_date"])
    pending = rows.join(tables.scrape_log(spark, base_dir), "dot_number", "left_anti")
    order = [F.col("mcs150_date").desc_nulls_last(), F.col("dot_number").asc()]
    ranked = with_position(pending, order, n)
    return ranked.select("pos", "dot_number", F.upper(py_strip("legal_name")).alias("legal_name"))


def backfill_progress(spark: SparkSession, base_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Lookup progress of one state: done, total, pending and percent."""
    c = state_carriers(spark, base_dir, state)
    logged = tables.scrape_log(spark, base_dir).select("dot_number", F.lit(1).alias("_done"))
    j = c.join(logged, "dot_number", "left")
    agg = j.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                F.count("_done").cast("bigint").alias("done"))
    return agg.select(F.lit(state).alias("state"), "total", "done",
                      (F.col("total") - F.col("done")).alias("pending"),
                      pct_half_even(F.col("done"), F.col("total")).alias("pct"))


def lookup_plan(spark: SparkSession, base_dir: str, as_of: str = RUN_AS_OF, max_age: int = 30) -> DataFrame:
    """Every lookup that is due, in the order of its registry's queue, with the reason and its earliest start.

    Liens about to expire come first, then failed lookups, carriers never looked up, and lookups older than
    `max_age` days. Both queues are numbered by one distributed sort; a registry takes one request at a time.
    """
    c = carriers(spark, base_dir, ["phy_state", "mcs150_date"]).where(F.col("phy_state").isin(*SECONDS_APART))
    expiring = tables.ucc_filings(spark, base_dir).where(F.col("alert_priority").isin("P2b", "P2c")).select(
        "dot_number", F.col("state_registry").alias("phy_state"), F.lit(0).alias("_expiring")).distinct()
    log = tables.scrape_log(spark, base_dir).select(
        "dot_number", F.col("status").eqNullSafe("error").alias("_failed"),
        (F.try_to_timestamp("scraped_at") < _cutoff(as_of, max_age)).alias("_stale"))
    rank = (F.when(F.col("_expiring").isNotNull(), 0).when(F.col("_failed"), 1)
            .when(F.col("_failed").isNull(), 2).when(F.col("_stale"), 3))
    due = c.join(expiring, ["dot_number", "phy_state"], "left").join(log, "dot_number", "left").select(
        F.col("phy_state").alias("registry"), "dot_number", "mcs150_date", rank.alias("_rank")).where("_rank IS NOT NULL")
    ranked = with_position(due, [F.col("registry"), F.col("_rank"), F.col("mcs150_date").desc_nulls_last(), F.col("dot_number")])
    first = ranked.groupBy("registry").agg(F.min("pos").alias("_first"))  # one row for each registry
    pos = F.col("pos") - F.col("_first")
    apart = F.create_map(*[F.lit(x) for pair in SECONDS_APART.items() for x in pair])
    return ranked.join(F.broadcast(first), "registry").select(
        "registry", (pos + 1).alias("pos"), "dot_number",
        F.element_at(F.array(*map(F.lit, REASONS)), F.col("_rank") + 1).alias("reason"),
        (pos * apart[F.col("registry")]).alias("starts_after"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the work lists (default state CA, run date 2027-01-01).

_STATE_KEYS = f"SELECT dot_number FROM ({sql_latest(sql_active_raw('census_raw', ('CA',)))})"
_RUN_CUTOFF = "(TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL {days} DAY)"

NEVER_LOOKED_UP_SQL = f"{_STATE_KEYS} WHERE dot_number NOT IN (SELECT dot_number FROM scrape_log)"

FAILED_LOOKUPS_SQL = (f"{_STATE_KEYS} WHERE dot_number IN "
                      f"(SELECT dot_number FROM scrape_log WHERE status = 'error')")

WATCHLIST_SQL = f"""
{_STATE_KEYS} WHERE dot_number IN (SELECT dot_number FROM ucc_filings
                                   WHERE state_registry = 'CA' AND alert_priority IN ('P2b', 'P2c'))
   OR dot_number NOT IN (SELECT dot_number FROM scrape_log)
"""

STALE_LOOKUPS_SQL = (f"{_STATE_KEYS} WHERE dot_number IN (SELECT dot_number FROM scrape_log "
                     f"WHERE TRY_CAST(scraped_at AS TIMESTAMPTZ) < {_RUN_CUTOFF.format(days=30)})")

DONE_KEYS_SQL = ("SELECT dot_number FROM scrape_log UNION "
                 "SELECT dot_number FROM registry_responses")

NEXT_BATCH_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY mcs150_date DESC NULLS LAST, dot_number) AS pos, dot_number,
         upper({sql_strip('legal_name')}) AS legal_name
  FROM ({sql_latest(sql_active_raw('census_raw', ('CA',)))})
  WHERE dot_number NOT IN (SELECT dot_number FROM scrape_log))
WHERE pos <= 500
"""

BACKFILL_PROGRESS_SQL = f"""
WITH c AS ({_STATE_KEYS}),
a AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE dot_number IN (SELECT dot_number FROM scrape_log)) AS done FROM c)
SELECT 'CA' AS state, total, done, total - done AS pending,
       CASE WHEN total = 0 THEN 0.0
            ELSE round_even(CAST(100 * done AS DECIMAL(38, 10)) / total, 1)::DOUBLE END AS pct
FROM a
"""

LOOKUP_PLAN_SQL = f"""
WITH due AS (
  SELECT c.phy_state AS registry, c.dot_number, c.mcs150_date,
         CASE WHEN EXISTS (SELECT 1 FROM ucc_filings u WHERE u.dot_number = c.dot_number AND u.state_registry = c.phy_state
                           AND u.alert_priority IN ('P2b', 'P2c')) THEN 0
              WHEN l.status = 'error' THEN 1 WHEN l.dot_number IS NULL THEN 2
              WHEN TRY_CAST(l.scraped_at AS TIMESTAMPTZ) < {_RUN_CUTOFF.format(days=30)} THEN 3 END AS reason
  FROM ({sql_carriers()}) c LEFT JOIN scrape_log l USING (dot_number) WHERE c.phy_state IN ('FL', 'CA')),
p AS (SELECT *, row_number() OVER (PARTITION BY registry ORDER BY reason, mcs150_date DESC NULLS LAST, dot_number) AS pos
      FROM due WHERE reason IS NOT NULL)
SELECT registry, pos, dot_number, ['expiring', 'failed', 'new', 'stale'][reason + 1] AS reason,
       (pos - 1) * CASE registry WHEN 'FL' THEN 1.0 ELSE 2.5 END::DOUBLE AS starts_after
FROM p
"""
