"""Lien-free leads whose operator holds liens under another carrier number.

Liens are matched by name, so an operator who renamed or registered again looks free of them. Carrier
numbers are related when they share a phone or an earlier, revoked number, and relatives of relatives
count too. A shared value links each of its carriers to the smallest one only, so a phone that
thousands of carriers share costs one link for each of them, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.priority import is_active
from lienlens.functions.text import py_strip
from lienlens.operators.components import connected_components
from lienlens.operators.master import matched
from lienlens.plans.common import MASTER_ROWS_SQL, master, sql_strip
from lienlens.sources import tables

KEY = "dot_number"


def related_carriers(raw: DataFrame) -> DataFrame:
    """(node, component) of every carrier number in the raw census that has a relative."""
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) == 10, digits).when(digits.rlike("^1[0-9]{10}$"), F.substring(digits, 2, 10))
    earlier = py_strip("prior_revoke_dot_number")
    # A revoked number names its holder too, if that carrier is still in the census.
    shared = raw.select(KEY, F.explode(F.array(
        F.concat(F.lit("phone "), phone), F.concat(F.lit("number "), F.when(earlier != "", earlier)),
        F.concat(F.lit("number "), KEY))).alias("value")).where("value IS NOT NULL").distinct()
    first = shared.groupBy("value").agg(F.min(KEY).alias("b"), F.max(KEY).alias("last")).where("b < last").drop("last")
    return connected_components(shared.join(first, "value").select(F.col(KEY).alias("a"), "b"))


def lead_identity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """P1 carriers with the number of their relatives and of the liens these hold."""
    leads = master(spark, base_dir, as_of=None).where("priority = 'P1'").select(KEY)
    related = related_carriers(tables.census_raw(spark, base_dir)).withColumnRenamed("node", KEY)
    liens = matched(tables.ucc_filings(spark, base_dir)).groupBy(KEY).agg(
        F.count("*").alias("own"), F.count_if(is_active("filing_status")).alias("own_active"))
    related = related.join(liens, KEY, "left").na.fill(0, ["own", "own_active"])
    groups = related.groupBy("component").agg(F.count("*").alias("size"), F.sum("own").alias("liens"),
                                              F.sum("own_active").alias("active"))
    found = leads.join(related, KEY, "left").join(groups, "component", "left")

    def others(total: str, own: F.Column) -> F.Column:
        return F.coalesce(F.col(total) - own, F.lit(0)).cast("bigint")

    return found.select(KEY, F.coalesce("component", KEY).alias("group_id"), others("size", F.lit(1)).alias("n_related"),
                        others("liens", F.col("own")).alias("n_liens"), others("active", F.col("own_active")).alias("n_active"))


# The same over the landed tables: everything reachable through shared values, carrier by carrier.
_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
_EARLIER = sql_strip("prior_revoke_dot_number")
LEAD_IDENTITY_SQL = f"""
WITH RECURSIVE v AS (
  SELECT dot_number, 'p' || right({_DIGITS}, 10) AS value FROM census_raw
  WHERE length({_DIGITS}) = 10 OR regexp_full_match({_DIGITS}, '1[0-9]{{10}}')
  UNION SELECT dot_number, 'n' || {_EARLIER} FROM census_raw WHERE {_EARLIER} <> ''
  UNION SELECT dot_number, 'n' || dot_number FROM census_raw),
m AS (SELECT dot_number FROM ({MASTER_ROWS_SQL}) WHERE priority = 'P1'),
r AS (SELECT dot_number, dot_number AS relative FROM m
      UNION SELECT r.dot_number, b.dot_number FROM r JOIN v a ON a.dot_number = r.relative JOIN v b ON b.value = a.value),
l AS (SELECT dot_number, count(*) AS n,
             count(*) FILTER (WHERE lower({sql_strip('filing_status')}) IN ('filed', 'active')) AS n_active
      FROM ucc_filings WHERE match_found = 1 GROUP BY dot_number)
SELECT r.dot_number, min(r.relative) AS group_id, count(*) - 1 AS n_related,
       CAST(coalesce(sum(l.n) FILTER (WHERE r.relative <> r.dot_number), 0) AS BIGINT) AS n_liens,
       CAST(coalesce(sum(l.n_active) FILTER (WHERE r.relative <> r.dot_number), 0) AS BIGINT) AS n_active
FROM r LEFT JOIN l ON l.dot_number = r.relative GROUP BY r.dot_number
"""
