"""Refreshes the serving tables of the dashboard together, without publishing master and liens again.

Master rows are scanned once for the counts by priority and by state, and liens once for the lenders,
by grouping sets. The five tables are written as one version and one commit switches readers to all of
them, so they always describe the same rows; if a write fails, the version before stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.operators.ordering import with_position
from lienlens.plans import reports
from lienlens.plans.common import MASTER_ROWS_SQL, master
from lienlens.plans.publish import publish_root, publish_tables, read_published
from lienlens.session import write_once
from lienlens.sources import tables

SERVING_TABLES = ("priority_counts", "state_counts", "top_parties", "secured_parties", "scraper_status")
OUTCOMES = ("total", "scraped", "found", "not_found", "errors")


def serving_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five tables by name, with the columns of the reports they hold."""
    log = tables.scrape_log(spark, base_dir).select("dot_number", "status")
    rows = master(spark, base_dir, as_of=None).join(log, "dot_number", "left")
    outcomes = [F.count_if(F.col("status") == status).alias(name)
                for status, name in (("found", "found"), ("not_found", "not_found"), ("error", "errors"))]
    counts = write_once(rows.groupingSets([["priority"], ["phy_state"]], "priority", "phy_state").agg(
        F.grouping("priority").alias("by_state"), F.count("*").alias("n"), F.count("scraped_at").alias("scraped"), *outcomes,
        F.max("scraped_at").alias("last_scraped")), "serving_counts")
    parties = reports.lien_parties(tables.ucc_filings(spark, base_dir)).distinct()
    reach = write_once(parties.groupingSets([["party"], ["party", "secured_party_type"]], "party", "secured_party_type").agg(
        F.grouping("secured_party_type").alias("all_types"), F.count_distinct("dot_number").alias("carriers")), "serving_parties")
    states = counts.where("by_state = 1")
    ranked = with_position(reach.where("all_types = 1").select("party", "carriers"), [F.desc("carriers"), F.asc("party")], pos_col="rank")
    return {
        "priority_counts": counts.where("by_state = 0").select("priority", "n"),
        "state_counts": states.select("phy_state", "n"),
        "top_parties": ranked.select("rank", "party", "carriers"),
        "secured_parties": reach.where("all_types = 0").select("party", "secured_party_type", "carriers"),
        "scraper_status": states.select("phy_state", F.col("n").alias("total"), *OUTCOMES[1:], "last_scraped"),
    }


def serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """The published serving tables as one list: table_name, item, detail, n, last_scraped."""
    status = read_published(spark, root, "scraper_status").unpivot(["phy_state", "last_scraped"], list(OUTCOMES), "detail", "n")
    columns = {"priority_counts": ("priority", F.lit(""), "n"), "state_counts": ("phy_state", F.lit(""), "n"),
               "top_parties": ("party", F.lit(""), "carriers"),
               "secured_parties": ("party", F.col("secured_party_type"), "carriers")}
    rows = status.select(F.lit("scraper_status").alias("table_name"), F.col("phy_state").alias("item"), "detail",
                         F.col("n").cast("bigint").alias("n"), "last_scraped")
    for name, (item, detail, n) in columns.items():
        rows = rows.union(read_published(spark, root, name).select(
            F.lit(name), item, detail, F.col(n).cast("bigint"), F.lit(None).cast("string")))
    return rows


def serving_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publishes the five serving tables as one new version and reads them back."""
    root = root or os.path.join(publish_root(spark), "serving")
    publish_tables(spark, serving_tables(spark, base_dir), root, view_prefix="serving_")
    return serving_rows(spark, root)


SERVING_ROWS_SQL = f"""
SELECT 'priority_counts' AS table_name, priority AS item, '' AS detail, n, NULL::VARCHAR AS last_scraped
FROM ({reports.PRIORITY_COUNTS_SQL})
UNION ALL SELECT 'state_counts', phy_state, '', count(*), NULL FROM ({MASTER_ROWS_SQL}) GROUP BY phy_state
UNION ALL SELECT 'top_parties', party, '', carriers, NULL FROM ({reports.TOP_PARTIES_SQL})
UNION ALL SELECT 'secured_parties', party, secured_party_type, carriers, NULL FROM ({reports.SECURED_PARTIES_SQL})
UNION ALL SELECT 'scraper_status', phy_state, detail, n, last_scraped
FROM (SELECT phy_state, last_scraped, unnest(['total', 'scraped', 'found', 'not_found', 'errors']) AS detail,
             unnest([total, scraped, found, not_found, errors]) AS n FROM ({reports.COVERAGE_BY_STATE_SQL}))
"""
