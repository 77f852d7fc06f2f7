"""Reports over the master, the lookup log and the stored filings: priority and
coverage counts, dashboard metrics, lender rankings and per-carrier histories.

Distinct counts are exact unless a job says otherwise; Spark plans them as a
de-duplicating aggregation on (group, carrier) followed by a count, both
pre-aggregated on the map side, so a lender holding a tenth of all liens does
not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.lenders import LENDER_KEYWORDS, PARTY_TYPES, classify_lender
from lienlens.functions.numbers import pct_half_even
from lienlens.functions.priority import MASTER_ERROR, NO_DATA, PRIORITY_RANK
from lienlens.functions.text import is_blank, py_strip
from lienlens.operators.master import matched
from lienlens.operators.ordering import with_position
from lienlens.plans.common import MASTER_ROWS_SQL, carriers, master, sql_strip, sql_typed_carriers
from lienlens.sources import tables

FILING_AGENT_MARK = "AS REPRESENTATIVE"


def priority_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    m = master(spark, base_dir, as_of=None)
    return m.groupBy("priority").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _carriers_with_log(spark: SparkSession, base_dir: str) -> DataFrame:
    c = carriers(spark, base_dir, ["phy_state"])
    log = tables.scrape_log(spark, base_dir).select("dot_number", "status", "scraped_at")
    return c.join(log, "dot_number", "left")


def coverage_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup coverage per state of the carriers in the master."""
    j = _carriers_with_log(spark, base_dir)
    s = F.col("status")
    return j.groupBy("phy_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count("scraped_at").cast("bigint").alias("scraped"),
        F.count_if(s == "found").cast("bigint").alias("found"),
        F.count_if(s == "not_found").cast("bigint").alias("not_found"),
        F.count_if(s == "error").cast("bigint").alias("errors"),
        F.max("scraped_at").alias("last_scraped"),
    )


def coverage_by_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup outcomes per registry code for census carriers, with percent searched."""
    return registry_coverage(spark, base_dir).drop("last_scraped")


def registry_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup outcomes per registry code, with percent searched and the time of the last lookup.

    A logged carrier counts under every registry holding its filings (else its
    state, else FL), so a carrier in two registries counts in both.
    """
    c = carriers(spark, base_dir, ["phy_state"])
    log = tables.scrape_log(spark, base_dir).select("dot_number", "status", "scraped_at")
    regs = (tables.ucc_filings(spark, base_dir).where(F.col("state_registry").isNotNull())
            .select("dot_number", "state_registry").distinct())
    logged = c.join(log, "dot_number", "inner").join(regs, "dot_number", "left")
    coded = logged.select(F.coalesce("state_registry", "phy_state", F.lit("FL")).alias("code"), "status", "scraped_at")
    s = F.col("status")
    by_code = coded.groupBy("code").agg(
        F.count_if(s == "found").cast("bigint").alias("found"),
        F.count_if(s == "not_found").cast("bigint").alias("not_found"),
        F.count_if(s == "error").cast("bigint").alias("error"),
        F.max("scraped_at").alias("last_scraped"),
    )
    per_state = c.groupBy(F.col("phy_state").alias("code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("carriers"))
    j = by_code.join(per_state, "code", "left").select(
        "code", F.coalesce("carriers", F.lit(0)).cast("bigint").alias("carriers"),
        *[F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in ("found", "not_found", "error")], "last_scraped")
    searched = F.col("found") + F.col("not_found") + F.col("error")
    return j.select("*", F.when(F.col("carriers") > 0,
                                pct_half_even(searched, F.col("carriers"))).alias("pct"))


def lead_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of dashboard lead metrics."""
    m = master(spark, base_dir, as_of=None)
    p = F.col("priority")
    processed = F.count_if(p.isin(*PRIORITY_RANK))
    agg = m.agg(
        *[F.count_if(p == label).cast("bigint").alias(label.lower())
          for label in ("P1", "P2a", "P2b", "P2c", "P3", "P4")],
        F.count(F.lit(1)).cast("bigint").alias("total"),
        processed.cast("bigint").alias("processed"),
        F.count_if(p == NO_DATA).cast("bigint").alias("never"),
        F.count_if(p == MASTER_ERROR).cast("bigint").alias("errors"),
    )
    rate = pct_half_even(F.col("p1"), F.col("processed"), scale=0).cast("bigint")
    return agg.select("*", rate.alias("p1_rate"))


# ------------------------------------------------------------------ lenders


def lien_parties(filings: DataFrame) -> DataFrame:
    """Liens with a named lender: (party stripped, case kept), carrier, stored type."""
    return matched(filings).where(~is_blank("secured_party")).select(
        py_strip("secured_party").alias("party"), "dot_number", "secured_party_type")


def _ranked(per_party: DataFrame, k: int | None) -> DataFrame:
    order = [F.col("carriers").desc(), F.col("party").asc()]
    return with_position(per_party, order, k, pos_col="rank").select("rank", "party", "carriers")


def party_reach(parties: DataFrame) -> DataFrame:
    return parties.groupBy("party").agg(F.count_distinct("dot_number").cast("bigint").alias("carriers"))


def top_parties_of(filings: DataFrame, k: int | None = None) -> DataFrame:
    """Lenders of the given filings ranked by distinct carriers they hold liens on."""
    return _ranked(party_reach(lien_parties(filings)), k)


def top_parties(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Lenders ranked by distinct carriers they hold liens on."""
    return top_parties_of(tables.ucc_filings(spark, base_dir), k)


def competitor_ranking(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """As :func:`top_parties`, without filing agents (they file for lenders, they are not lenders)."""
    parties = lien_parties(tables.ucc_filings(spark, base_dir)).where(
        ~F.upper(F.col("party")).contains(FILING_AGENT_MARK))
    return _ranked(party_reach(parties), k)


def top_parties_approx(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct carriers per lender estimated with HyperLogLog++ (relative error ``rsd``).

    Each task keeps one fixed-size sketch per lender, so memory and shuffle do
    not grow with the number of carriers.
    """
    parties = lien_parties(tables.ucc_filings(spark, base_dir))
    return parties.groupBy("party").agg(
        F.approx_count_distinct("dot_number", rsd).cast("bigint").alias("carriers"))


def secured_parties_of(filings: DataFrame) -> DataFrame:
    """Lenders of the given filings by stored type, with the distinct carriers they hold liens on."""
    return lien_parties(filings).groupBy("party", "secured_party_type").agg(
        F.count_distinct("dot_number").cast("bigint").alias("carriers"))


def secured_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    return secured_parties_of(tables.ucc_filings(spark, base_dir))


def party_type(stored: Column, party: Column) -> Column:
    """Stored lender type when present, else the keyword class of the name."""
    return F.when(~is_blank(stored), stored).otherwise(classify_lender(party))


def secured_type_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lender reach per type; all four types always appear.

    ``sum_carriers`` adds per-lender distinct carriers (a carrier with two banks
    counts twice); ``distinct_carriers`` counts each carrier once per type.
    """
    parties = lien_parties(tables.ucc_filings(spark, base_dir)).select(
        "party", "dot_number", party_type(F.col("secured_party_type"), F.col("party")).alias("type"))
    per_party = parties.groupBy("party", "type").agg(F.count_distinct("dot_number").alias("c"))
    summed = per_party.groupBy("type").agg(F.sum("c").cast("bigint").alias("sum_carriers"))
    distinct = parties.groupBy("type").agg(
        F.count_distinct("dot_number").cast("bigint").alias("distinct_carriers"))
    types = spark.createDataFrame([(t,) for t in PARTY_TYPES], "type string")
    # Four labels: a fixed list, joined with the per-type totals (one row per type).
    return types.join(summed, "type", "left").join(distinct, "type", "left").select(
        "type", F.coalesce("sum_carriers", F.lit(0)).cast("bigint").alias("sum_carriers"),
        F.coalesce("distinct_carriers", F.lit(0)).cast("bigint").alias("distinct_carriers"))


# ------------------------------------------------------------------ histories and audits

FILING_HISTORY_TYPE = (
    "array<struct<seq:int,ucc_number:string,status:string,expires_date:string,days:int,party:string>>"
)


def filing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched carrier: the searched name and its liens in filing order."""
    f = tables.ucc_filings(spark, base_dir)
    lien = F.when(F.col("match_found") == 1, F.struct(
        F.col("id"), F.col("ucc_number"), F.col("filing_status").alias("status"),
        F.col("expires_date"), F.col("days_to_expiry").alias("days"),
        F.col("secured_party").alias("party")))
    g = f.groupBy("dot_number").agg(
        F.min(F.struct("id", "legal_name_searched")).getField("legal_name_searched").alias("search_name"),
        F.array_sort(F.collect_list(lien)).alias("_liens"))
    numbered = F.transform("_liens", lambda x, i: F.struct(
        (i + 1).cast("int").alias("seq"), x.getField("ucc_number").alias("ucc_number"),
        x.getField("status").alias("status"), x.getField("expires_date").alias("expires_date"),
        x.getField("days").cast("int").alias("days"), x.getField("party").alias("party")))
    return g.select("dot_number", "search_name", numbered.alias("filings"))


def error_leak_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored lien rows of carriers whose last lookup failed, per registry (0 expected)."""
    f = tables.ucc_filings(spark, base_dir).select("dot_number", "state_registry")
    errors = tables.scrape_log(spark, base_dir).where(F.col("status") == "error").select(
        "dot_number", F.lit(True).alias("_err"))
    j = f.join(errors, "dot_number", "left")
    return j.groupBy("state_registry").agg(F.count_if(F.col("_err")).cast("bigint").alias("leaked"))


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of the reports over the landed tables.


def _pct_sql(num: str, den: str, scale: int = 1) -> str:
    return (f"CASE WHEN {den} = 0 THEN 0.0 ELSE "
            f"round_even(CAST(100 * ({num}) AS DECIMAL(38, 10)) / {den}, {scale})::DOUBLE END")


def classify_sql(x: str) -> str:
    name = f"upper(coalesce({x}, ''))"
    cases = " ".join(f"WHEN regexp_matches({name}, '\\b({'|'.join(words)})\\b') THEN '{label}'"
                     for label, words in LENDER_KEYWORDS)
    return f"CASE {cases} ELSE 'other' END"


_PARTIES_SQL = (f"SELECT {sql_strip('secured_party')} AS party, dot_number, secured_party_type "
                f"FROM ucc_filings WHERE match_found = 1 AND coalesce({sql_strip('secured_party')}, '') <> ''")

PRIORITY_COUNTS_SQL = f"SELECT priority, count(*) AS n FROM ({MASTER_ROWS_SQL}) GROUP BY priority"

COVERAGE_BY_STATE_SQL = f"""
SELECT phy_state, count(*) AS total, count(scraped_at) AS scraped,
       count(*) FILTER (WHERE log_status = 'found') AS found,
       count(*) FILTER (WHERE log_status = 'not_found') AS not_found,
       count(*) FILTER (WHERE log_status = 'error') AS errors, max(scraped_at) AS last_scraped
FROM ({MASTER_ROWS_SQL}) GROUP BY phy_state
"""

COVERAGE_BY_REGISTRY_SQL = f"""
WITH c AS ({sql_typed_carriers(['dot_number', 'phy_state'])}),
regs AS (SELECT DISTINCT dot_number, state_registry FROM ucc_filings WHERE state_registry IS NOT NULL),
coded AS (SELECT coalesce(r.state_registry, c.phy_state, 'FL') AS code, l.status
          FROM c JOIN scrape_log l USING (dot_number) LEFT JOIN regs r USING (dot_number)),
by_code AS (SELECT code, count(*) FILTER (WHERE status = 'found') AS found,
                   count(*) FILTER (WHERE status = 'not_found') AS not_found,
                   count(*) FILTER (WHERE status = 'error') AS error FROM coded GROUP BY code),
per_state AS (SELECT phy_state AS code, count(*) AS carriers FROM c GROUP BY phy_state),
j AS (SELECT code, coalesce(carriers, 0) AS carriers, coalesce(found, 0) AS found,
             coalesce(not_found, 0) AS not_found, coalesce(error, 0) AS error
      FROM by_code LEFT JOIN per_state USING (code))
SELECT *, CASE WHEN carriers > 0 THEN {_pct_sql('found + not_found + error', 'carriers')} END AS pct FROM j
"""

LEAD_METRICS_SQL = f"""
WITH a AS (
  SELECT count(*) FILTER (WHERE priority = 'P1') AS p1, count(*) FILTER (WHERE priority = 'P2a') AS p2a,
         count(*) FILTER (WHERE priority = 'P2b') AS p2b, count(*) FILTER (WHERE priority = 'P2c') AS p2c,
         count(*) FILTER (WHERE priority = 'P3') AS p3, count(*) FILTER (WHERE priority = 'P4') AS p4,
         count(*) AS total,
         count(*) FILTER (WHERE priority IN ('P1', 'P2a', 'P2b', 'P2c', 'P3', 'P4')) AS processed,
         count(*) FILTER (WHERE priority = 'Sin datos') AS never,
         count(*) FILTER (WHERE priority = 'Error') AS errors
  FROM ({MASTER_ROWS_SQL}))
SELECT *, CAST({_pct_sql('p1', 'processed', 0)} AS BIGINT) AS p1_rate FROM a
"""

TOP_PARTIES_SQL = f"""
SELECT row_number() OVER (ORDER BY carriers DESC, party) AS rank, party, carriers
FROM (SELECT party, count(DISTINCT dot_number) AS carriers FROM ({_PARTIES_SQL}) GROUP BY party)
"""

COMPETITOR_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY carriers DESC, party) AS rank, party, carriers
FROM (SELECT party, count(DISTINCT dot_number) AS carriers FROM ({_PARTIES_SQL})
      WHERE NOT contains(upper(party), '{FILING_AGENT_MARK}') GROUP BY party)
"""

SECURED_PARTIES_SQL = (f"SELECT party, secured_party_type, count(DISTINCT dot_number) AS carriers "
                       f"FROM ({_PARTIES_SQL}) GROUP BY party, secured_party_type")

SECURED_TYPE_TOTALS_SQL = f"""
WITH p AS (SELECT party, dot_number,
                  CASE WHEN coalesce({sql_strip('secured_party_type')}, '') <> '' THEN secured_party_type
                       ELSE {classify_sql('party')} END AS type
           FROM ({_PARTIES_SQL})),
s AS (SELECT type, sum(c) AS sum_carriers FROM (SELECT party, type, count(DISTINCT dot_number) AS c
                                                FROM p GROUP BY party, type) GROUP BY type),
d AS (SELECT type, count(DISTINCT dot_number) AS distinct_carriers FROM p GROUP BY type),
t(type) AS (VALUES ('factor'), ('trust'), ('bank'), ('other'))
SELECT type, CAST(coalesce(sum_carriers, 0) AS BIGINT) AS sum_carriers,
       coalesce(distinct_carriers, 0) AS distinct_carriers
FROM t LEFT JOIN s USING (type) LEFT JOIN d USING (type)
"""

FILING_HISTORY_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY dot_number, match_found = 1 ORDER BY id) AS seq
           FROM ucc_filings)
SELECT dot_number, arg_min_null(legal_name_searched, id) AS search_name,
       coalesce(list({'seq': CAST(seq AS INTEGER), 'ucc_number': ucc_number, 'status': filing_status,
                      'expires_date': expires_date, 'days': days_to_expiry, 'party': secured_party}
                     ORDER BY id) FILTER (WHERE match_found = 1), []) AS filings
FROM f GROUP BY dot_number
"""

ERROR_LEAK_SQL = """
SELECT state_registry, count(*) FILTER (WHERE dot_number IN
         (SELECT dot_number FROM scrape_log WHERE status = 'error')) AS leaked
FROM ucc_filings GROUP BY state_registry
"""
