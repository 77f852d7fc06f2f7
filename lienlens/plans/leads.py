"""Lead lists over the master: whom to call, expiring liens, lien-free carriers
by cargo, fleet or equipment, and balanced samples for the dashboard.

Lists with a position use :func:`with_position`, which numbers rows without
gathering them in one task; samples per group use ``row_number`` windows
bounded by a literal limit, which Spark turns into a map-side per-group
top-k before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienlens.functions.priority import P2C_MAX_DAYS
from lienlens.functions.text import is_blank, py_strip
from lienlens.operators.master import AS_OF
from lienlens.operators.ordering import with_position
from lienlens.plans.common import MASTER_ROWS_SQL, master, sql_strip

DEFAULT_CARGO = ("crgo_genfreight", "crgo_produce", "crgo_coldfood")

# Alert sample quotas per priority for a 500-carrier sample.
ALERT_QUOTA: dict[str, int] = {"P1": 150, "P2b": 60, "P2c": 60, "P2a": 80, "P3": 60, "P4": 90}
ALERT_QUOTA_BASE = 500


def call_list(spark: SparkSession, base_dir: str, with_phone: bool = False,
              limit: int | None = None, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Carriers to call: best priority first, soonest expiry, then name."""
    m = master(spark, base_dir, ["phone"], as_of=as_of).where(F.col("prio_rank") < 9)
    if with_phone:
        m = m.where(~is_blank("phone"))
    order = [F.col("prio_rank").asc(), F.col("expires_date_iso").asc_nulls_last(),
             F.col("legal_name").asc(), F.col("dot_number").asc()]
    ranked = with_position(m.select("dot_number", "priority", "expires_date_iso", "legal_name",
                                    "prio_rank"), order, limit)
    return ranked.select("pos", "dot_number", "priority", "expires_date_iso", "legal_name")


def expiring_liens(spark: SparkSession, base_dir: str, n: int = P2C_MAX_DAYS,
                   as_of: dt.date | str = AS_OF) -> DataFrame:
    """Carriers whose soonest active lien expires within ``n`` days (live), soonest first."""
    m = master(spark, base_dir, as_of=as_of)
    return (m.where(F.col("priority").isin("P2b", "P2c") & F.col("days").between(0, n))
            .select("dot_number", "priority", "days").orderBy("days", "dot_number"))


def cargo_leads(spark: SparkSession, base_dir: str, state: str = "FL",
                cargo: Sequence[str] = DEFAULT_CARGO, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Lien-free carriers of a state hauling any of the given cargo types."""
    m = master(spark, base_dir, list(cargo), as_of=as_of)
    hauls = None
    for c in cargo:
        cond = F.coalesce(F.col(c) == "X", F.lit(False))
        hauls = cond if hauls is None else hauls | cond
    return m.where((F.col("priority") == "P1") & (F.col("phy_state") == state) & hauls).select(
        "dot_number", "legal_name")


def fleet_band_leads(spark: SparkSession, base_dir: str, state: str = "FL", low: int = 5,
                     high: int = 25, limit: int | None = None,
                     as_of: dt.date | str = AS_OF) -> DataFrame:
    """Lien-free carriers of a state with a mid-size fleet and a phone, largest first."""
    m = master(spark, base_dir, ["phone"], as_of=as_of)
    keep = m.where((F.col("priority") == "P1") & (F.col("phy_state") == state)
                   & F.col("units").between(low, high) & F.col("phone").isNotNull())
    ranked = with_position(keep.select("dot_number", "units", "phone"),
                           [F.col("units").desc(), F.col("dot_number").asc()], limit)
    return ranked.select("pos", "dot_number", "units", "phone")


def owned_asset_leads(spark: SparkSession, base_dir: str, min_owned: int = 5,
                      limit: int | None = None, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Lien-free carriers owning at least ``min_owned`` trucks, tractors and trailers."""
    m = master(spark, base_dir, ["owntruck", "owntract", "owntrail"], as_of=as_of)
    owned = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("owntruck", "owntract", "owntrail")),
                F.lit(0)).cast("bigint")
    keep = m.where(F.col("priority") == "P1").select("dot_number", owned.alias("owned")).where(
        F.col("owned") >= min_owned)
    ranked = with_position(keep, [F.col("owned").desc(), F.col("dot_number").asc()], limit)
    return ranked.select("pos", "dot_number", "owned")


def ideal_leads(spark: SparkSession, base_dir: str, min_power: int = 3, min_miles: int = 100_000,
                added_before: str = "20230101", limit: int | None = None,
                as_of: dt.date | str = AS_OF) -> DataFrame:
    """Lien-free, established carriers with owned equipment, high mileage and a phone."""
    m = master(spark, base_dir, ["owntruck", "owntract", "mcs150_mileage", "add_date",
                                 "prior_revoke_flag", "phone"], as_of=as_of)
    owned = F.coalesce(F.col("owntruck"), F.lit(0)) + F.coalesce(F.col("owntract"), F.lit(0))
    keep = m.where((F.col("priority") == "P1") & (owned >= min_power)
                   & (F.col("mcs150_mileage") > min_miles) & (F.col("add_date") < added_before)
                   & F.coalesce(F.col("prior_revoke_flag") != "Y", F.lit(True))
                   & F.col("phone").isNotNull())
    ranked = with_position(keep.select("dot_number", "mcs150_mileage"),
                           [F.col("mcs150_mileage").desc(), F.col("dot_number").asc()], limit)
    return ranked.select("pos", "dot_number", "mcs150_mileage")


def alert_quotas(n: int = ALERT_QUOTA_BASE) -> dict[str, int]:
    """Rows per priority for an ``n``-carrier alert sample (Python rounds half to even)."""
    return {p: max(1, round(q * n / ALERT_QUOTA_BASE)) for p, q in ALERT_QUOTA.items()}


def alert_sample(m: DataFrame, n: int = ALERT_QUOTA_BASE) -> DataFrame:
    """Master rows (with live ``days``) sampled per priority up to its quota, most urgent first."""
    quotas = alert_quotas(n)
    quota = F.create_map(*[x for p, q in quotas.items() for x in (F.lit(p), F.lit(q))])
    w = Window.partitionBy("priority").orderBy(F.col("days").asc_nulls_last(),
                                               F.col("legal_name"), F.col("dot_number"))
    ranked = m.where(F.col("priority").isin(*quotas)).withColumn("_rn", F.row_number().over(w))
    # The literal bound lets Spark keep at most that many rows per group on the map side.
    top = ranked.where(F.col("_rn") <= max(quotas.values()))
    return top.where(F.col("_rn") <= quota[F.col("priority")]).drop("_rn")


def alert_quota_sample(spark: SparkSession, base_dir: str, n: int = ALERT_QUOTA_BASE,
                       as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per priority, the most urgent carriers up to the priority's quota."""
    m = master(spark, base_dir, as_of=as_of).select("dot_number", "priority", "days", "legal_name")
    return alert_sample(m, n).select("dot_number", "priority", "days")


def balanced_sample(m: DataFrame, n: int = 300) -> DataFrame:
    """About ``n`` master rows spread evenly over states and, within a state, over priorities.

    Each state gets ``n // states``; each priority present in it gets
    ``max(1, budget // priorities)`` rows by name; a shortfall is filled by name
    from the rest; the state's rows are cut to its budget.
    """
    per_state = m.groupBy("phy_state").agg(F.count_distinct("priority").alias("n_prio"))
    # A scalar subquery over the per-state table (one row per state).
    n_states = per_state.select(F.count(F.lit(1))).scalar()
    budget_tbl = per_state.select(
        "phy_state", F.floor(F.lit(n) / n_states).cast("int").alias("_budget"), "n_prio")
    budget_tbl = budget_tbl.select(
        "phy_state", "_budget",
        F.greatest(F.lit(1), F.floor(F.col("_budget") / F.greatest(F.col("n_prio"), F.lit(1))))
        .cast("int").alias("_per_prio"))
    # One row per state: small by construction.
    j = m.join(F.broadcast(budget_tbl), "phy_state", "inner")
    w1 = Window.partitionBy("phy_state", "priority").orderBy("legal_name", "dot_number")
    # No row past the first n of its (state, priority) group can be picked, so the
    # literal bound lets Spark keep a per-group top-n on the map side instead of
    # sorting a hot group in one task.
    j = j.withColumn("_rn1", F.row_number().over(w1)).where(F.col("_rn1") <= n)
    in_quota = F.col("_rn1") <= F.col("_per_prio")
    w2 = Window.partitionBy("phy_state").orderBy(
        F.when(in_quota, 0).otherwise(1), F.when(in_quota, F.col("priority")).otherwise(F.lit("")),
        "legal_name", "dot_number")
    ranked = j.withColumn("_rn2", F.row_number().over(w2))
    top = ranked.where(F.col("_rn2") <= n)
    return top.where(F.col("_rn2") <= F.col("_budget")).drop("_budget", "_per_prio", "_rn1", "_rn2")


def balanced_carrier_sample(spark: SparkSession, base_dir: str, n: int = 300,
                            as_of: dt.date | str = AS_OF) -> DataFrame:
    """About ``n`` carriers spread evenly over states and, within a state, over priorities."""
    m = master(spark, base_dir, as_of=as_of).select("dot_number", "phy_state", "priority", "legal_name")
    return balanced_sample(m, n).select("dot_number", "phy_state", "priority")


def dirty_data_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality problems among lien-free leads (searched, no lien)."""
    m = master(spark, base_dir, ["phone", "undeliv_phy", "mcs150_date", "prior_revoke_flag"],
               as_of=None)
    leads = m.where(F.col("priority") == "P1")
    form = py_strip("mcs150_date")
    return leads.agg(
        F.count_if(is_blank("phone")).alias("no_phone"),
        F.count_if(F.coalesce(F.col("undeliv_phy") == "Y", F.lit(False))).alias("dead_address"),
        F.count_if(F.coalesce((form == "") | (form < "20240101"), F.lit(True))).alias("stale_form"),
        F.count_if(F.coalesce(F.col("prior_revoke_flag") == "Y", F.lit(False))).alias("revoked"),
        F.count(F.lit(1)).alias("total"),
    )


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the lead lists (as of 2027-01-01, default parameters).

CALL_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY prio_rank, expires_date_iso NULLS LAST, legal_name, dot_number) AS pos,
       dot_number, priority, expires_date_iso, legal_name
FROM ({MASTER_ROWS_SQL}) WHERE prio_rank < 9
"""

EXPIRING_LIENS_SQL = (f"SELECT dot_number, priority, days FROM ({MASTER_ROWS_SQL}) "
                      f"WHERE priority IN ('P2b', 'P2c') AND days BETWEEN 0 AND {P2C_MAX_DAYS}")

CARGO_LEADS_SQL = f"""
SELECT dot_number, legal_name FROM ({MASTER_ROWS_SQL})
WHERE priority = 'P1' AND phy_state = 'FL'
  AND (crgo_genfreight = 'X' OR crgo_produce = 'X' OR crgo_coldfood = 'X')
"""

FLEET_BAND_LEADS_SQL = f"""
SELECT row_number() OVER (ORDER BY units DESC, dot_number) AS pos, dot_number, units, phone
FROM ({MASTER_ROWS_SQL})
WHERE priority = 'P1' AND phy_state = 'FL' AND units BETWEEN 5 AND 25 AND phone IS NOT NULL
"""

OWNED_ASSET_LEADS_SQL = f"""
SELECT row_number() OVER (ORDER BY owned DESC, dot_number) AS pos, dot_number, owned
FROM (SELECT dot_number, coalesce(owntruck, 0) + coalesce(owntract, 0) + coalesce(owntrail, 0) AS owned
      FROM ({MASTER_ROWS_SQL}) WHERE priority = 'P1')
WHERE owned >= 5
"""

IDEAL_LEADS_SQL = f"""
SELECT row_number() OVER (ORDER BY mcs150_mileage DESC, dot_number) AS pos, dot_number, mcs150_mileage
FROM ({MASTER_ROWS_SQL})
WHERE priority = 'P1' AND coalesce(owntruck, 0) + coalesce(owntract, 0) >= 3
  AND mcs150_mileage > 100000 AND add_date < '20230101'
  AND coalesce(prior_revoke_flag <> 'Y', true) AND phone IS NOT NULL
"""

ALERT_QUOTA_SAMPLE_SQL = f"""
WITH q(priority, quota) AS (VALUES {', '.join(f"('{p}', {q})" for p, q in alert_quotas().items())})
SELECT dot_number, priority, days FROM (
  SELECT m.*, q.quota, row_number() OVER (PARTITION BY m.priority
                                          ORDER BY days NULLS LAST, legal_name, dot_number) AS rn
  FROM ({MASTER_ROWS_SQL}) m JOIN q USING (priority))
WHERE rn <= quota
"""

BALANCED_SAMPLE_SQL = f"""
WITH m AS (SELECT dot_number, phy_state, priority, legal_name FROM ({MASTER_ROWS_SQL})),
s AS (SELECT phy_state, count(DISTINCT priority) AS n_prio FROM m GROUP BY phy_state),
b AS (SELECT phy_state, CAST(300 // (SELECT count(*) FROM s) AS INTEGER) AS budget, n_prio FROM s),
r1 AS (SELECT m.*, budget, greatest(1, budget // greatest(n_prio, 1)) AS per_prio,
              row_number() OVER (PARTITION BY m.phy_state, priority ORDER BY legal_name, dot_number) AS rn1
       FROM m JOIN b USING (phy_state)),
r2 AS (SELECT *, row_number() OVER (PARTITION BY phy_state ORDER BY CASE WHEN rn1 <= per_prio THEN 0 ELSE 1 END,
              CASE WHEN rn1 <= per_prio THEN priority ELSE '' END, legal_name, dot_number) AS rn2 FROM r1)
SELECT dot_number, phy_state, priority FROM r2 WHERE rn2 <= budget
"""

DIRTY_DATA_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE coalesce({sql_strip('phone')}, '') = '') AS no_phone,
       count(*) FILTER (WHERE undeliv_phy = 'Y') AS dead_address,
       count(*) FILTER (WHERE coalesce({sql_strip('mcs150_date')}, '') = ''
                           OR {sql_strip('mcs150_date')} < '20240101') AS stale_form,
       count(*) FILTER (WHERE prior_revoke_flag = 'Y') AS revoked,
       count(*) AS total
FROM ({MASTER_ROWS_SQL}) WHERE log_status = 'not_found'
"""
