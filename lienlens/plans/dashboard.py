"""Dashboard feeds: lead cards, the searchable sample and the bundled dashboard document.

Every member of the document is a bounded sample or a small aggregate (its
size is set by a parameter or by the number of priorities, lender types or
registries, never by the number of carriers), so gathering each member into one
JSON value stays small however large the tables grow. The heavy work (master,
samples, distinct counts) runs as ordinary distributed jobs before that.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.lenders import classify_lender
from lienlens.functions.priority import PRIORITY_RANK, UNRANKED
from lienlens.functions.text import is_blank
from lienlens.operators.master import AS_OF, matched
from lienlens.operators.ordering import with_position
from lienlens.plans import leads, reports
from lienlens.plans.common import master
from lienlens.session import new_work_dir
from lienlens.sources import tables

# Card defaults: a carrier with no name, a missing text value.
NO_NAME = "(Sin nombre)"
NO_VALUE = "—"

# Carriers always offered first in the dashboard's search page, by searched name.
PINNED_NAMES: tuple[str, ...] = ()

CARD_COLUMNS = ["phy_city", "phy_zip", "phone", "mcs150_date"]
TOP_PARTIES_SHOWN = 10


def _text_or(c: str, default: str | None) -> Column:
    value = F.when(F.col(c) != "", F.col(c))
    return value if default is None else F.coalesce(value, F.lit(default))


def city_label(city: str = "phy_city", state: str = "phy_state", zip_code: str = "phy_zip") -> Column:
    """'CITY, ST ZIP' from the parts that are present."""
    city_part = F.when(F.col(city) != "", F.concat(F.col(city), F.lit(",")))
    return F.trim(F.concat_ws(" ", city_part, F.nullif(F.col(state), F.lit("")),
                              F.nullif(F.col(zip_code), F.lit(""))))


def alert_card() -> Column:
    """The 14-field alert card of a master row (live ``days`` included)."""
    return F.struct(
        F.col("dot_number").alias("dot"), _text_or("legal_name", NO_NAME).alias("name"),
        city_label().alias("city"), _text_or("phy_state", NO_VALUE).alias("state"),
        F.coalesce(F.col("units"), F.lit(0)).alias("units"), F.col("priority").alias("priority"),
        F.col("days").alias("days"), F.col("secured_party").alias("secured"),
        F.col("ucc_number").alias("ucc"), F.col("expires_date").alias("expires"),
        F.col("date_filed").alias("filed"), _text_or("phone", None).alias("phone"),
        F.col("secured_party_type").alias("spType"),
        F.coalesce(F.col("n_filings"), F.lit(0)).alias("nFilings"),
    )


def carrier_card() -> Column:
    """The 7-field carrier card of a master row."""
    return F.struct(
        F.col("dot_number").alias("dot"), _text_or("legal_name", NO_NAME).alias("name"),
        _text_or("phy_state", NO_VALUE).alias("state"),
        F.coalesce(F.col("units"), F.lit(0)).alias("units"),
        _text_or("phone", NO_VALUE).alias("phone"), _text_or("mcs150_date", NO_VALUE).alias("mcs150"),
        F.col("priority").alias("potential"),
    )


def _rank(c: str = "priority") -> Column:
    mapping = F.create_map(*[x for k, v in PRIORITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, F.col(c)), F.lit(UNRANKED))


def _card_master(spark: SparkSession, base_dir: str, as_of: dt.date | str) -> DataFrame:
    return master(spark, base_dir, CARD_COLUMNS, as_of=as_of)


def alert_cards(m: DataFrame, n: int) -> DataFrame:
    """Alert cards of the quota sample with the dashboard's sort keys."""
    s = leads.alert_sample(m, n)
    return s.select("dot_number", alert_card().alias("card"),
                    F.struct(_rank().alias("r"), F.col("days").isNull().alias("undated"),
                             F.coalesce(F.col("days"), F.lit(0)).alias("d"),
                             _text_or("legal_name", NO_NAME).alias("name"),
                             F.col("dot_number").alias("k")).alias("sort"))


def carrier_cards(m: DataFrame, n: int) -> DataFrame:
    """Carrier cards of the balanced sample, sorted by name."""
    s = leads.balanced_sample(m, n)
    return s.select("dot_number", carrier_card().alias("card"),
                    F.struct(_text_or("legal_name", NO_NAME).alias("name"),
                             F.col("dot_number").alias("k")).alias("sort"))


def lead_cards(spark: SparkSession, base_dir: str, n_alerts: int = leads.ALERT_QUOTA_BASE,
               n_carriers: int = 300, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Alert and carrier cards as JSON text, one row per card (NULL fields kept)."""
    m = _card_master(spark, base_dir, as_of)
    opts = {"ignoreNullFields": "false"}
    alerts = alert_cards(m, n_alerts).select(F.lit("alert").alias("kind"), "dot_number",
                                             F.to_json("card", opts).alias("card"))
    carriers = carrier_cards(m, n_carriers).select(F.lit("carrier").alias("kind"), "dot_number",
                                                   F.to_json("card", opts).alias("card"))
    return alerts.unionByName(carriers)


# ------------------------------------------------------------------ searchable sample


def searchable_sample(spark: SparkSession, base_dir: str, n: int = 300,
                      pinned: Sequence[str] = PINNED_NAMES) -> DataFrame:
    """Carriers for the search page: one per pinned name, topped up to ``n``.

    A pinned name picks the carrier of its lowest-id filing searched under that
    name (upper-case equality). The rest are carriers with a lien that names a
    lender and an expiry, by key, until ``n`` carriers are chosen.
    """
    f = tables.ucc_filings(spark, base_dir)
    names = spark.createDataFrame([(p, i) for i, p in enumerate(pinned)], "name string, ord int")
    # The pinned list is a parameter of a few names, broadcast to the filings scan.
    hits = f.join(F.broadcast(names), F.upper(F.col("legal_name_searched")) == F.col("name"))
    chosen = hits.groupBy("ord").agg(F.min(F.struct("id", "dot_number")).getField("dot_number")
                                     .alias("dot_number"))
    first = chosen.groupBy("dot_number").agg(F.min("ord").alias("ord"))
    pinned_rows = with_position(first, [F.col("ord")], len(pinned)).select(
        "dot_number", F.lit(True).alias("pinned"), (F.col("pos") - 1).alias("pos"))
    # At most len(pinned) rows.
    n_pinned = pinned_rows.count()
    good = matched(f).where(~is_blank("secured_party") & ~is_blank("expires_date"))
    extra = (good.select("dot_number").distinct()
             .join(pinned_rows.select("dot_number"), "dot_number", "left_anti"))
    top_up = with_position(extra, [F.col("dot_number")], max(0, n - n_pinned)).select(
        "dot_number", F.lit(False).alias("pinned"), (F.col("pos") + F.lit(n_pinned - 1)).alias("pos"))
    return pinned_rows.unionByName(top_up).select(
        (F.col("pos") + 1).alias("pos"), "dot_number", "pinned")


def search_entries(spark: SparkSession, base_dir: str, sample: DataFrame,
                   as_of: dt.date | str = AS_OF) -> DataFrame:
    """Per sampled carrier: its searched name and its numbered liens, for the search page."""
    from lienlens.functions.dates import mdy_to_date
    # The sample holds at most ``n`` carriers (a parameter), so it is broadcast.
    keys = F.broadcast(sample.select("dot_number", "pos"))
    f = tables.ucc_filings(spark, base_dir).join(keys, "dot_number", "left_semi")
    live = F.coalesce(F.date_diff(mdy_to_date("expires_date"), F.lit(str(as_of)).cast("date")),
                      F.col("days_to_expiry")).cast("int")
    lien = F.when((F.col("match_found") == 1) & ~is_blank("ucc_number"), F.struct(
        F.col("id"), F.col("ucc_number").alias("num"),
        _text_or("filing_status", NO_VALUE).alias("status"), _text_or("date_filed", None).alias("filed"),
        _text_or("expires_date", None).alias("lapse"), live.alias("days"),
        _text_or("secured_party", None).alias("party"), _text_or("secured_party_addr", None).alias("addr"),
        F.coalesce(_text_or("secured_party_type", None), classify_lender("secured_party")).alias("type"),
        _text_or("state_registry", NO_VALUE).alias("registry")))
    g = f.groupBy("dot_number").agg(
        F.min(F.struct("id", "legal_name_searched")).getField("legal_name_searched").alias("name"),
        F.array_sort(F.collect_list(lien)).alias("_liens"))
    return g.join(keys, "dot_number").select(
        "pos", F.col("name"), F.col("dot_number").alias("dot"),
        F.transform("_liens", lambda x: x.dropFields("id")).alias("filings"))


# ------------------------------------------------------------------ bundle


def json_string(c: Column) -> Column:
    """A text value written as a JSON string literal (quoted and escaped)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", "")


def _member(name: str, order: int, value: Column) -> Column:
    return F.struct(F.lit(order).alias("ord"), F.lit(name).alias("name"), value.alias("json"))


def _array_of(df: DataFrame, value: Column, sort: Column) -> Column:
    return df.agg(F.array_sort(F.collect_list(F.struct(sort.alias("s"), value.alias("v"))))
                   .alias("a")).select(F.transform("a", lambda x: x.getField("v")).alias("a"))


def dashboard_bundle(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     n_alerts: int = leads.ALERT_QUOTA_BASE, n_carriers: int = 300,
                     n_search: int = 300, as_of: dt.date | str = AS_OF,
                     generated_at: str | None = None) -> DataFrame:
    """Write the dashboard document as one JSON file and read it back (one row).

    Members: metrics, alerts, carriers, topParties, securedTypes, stateStats,
    uccSearch and generatedAt. Each is built as one small value and the eight
    values are joined by key into a single document, NULL fields kept.
    """
    opts = {"ignoreNullFields": "false"}
    m = _card_master(spark, base_dir, as_of)
    metrics_row = reports.lead_metrics(spark, base_dir)
    metrics = metrics_row.select(F.to_json(F.struct(
        *[F.col(c.lower()).alias(c) for c in ("P1", "P2a", "P2b", "P2c", "P3", "P4")],
        "total", "processed", F.col("never").alias("sinDatos"), "errors",
        F.col("p1_rate").alias("p1Rate")), opts).alias("j"))
    alerts = alert_cards(m, n_alerts)
    carriers = carrier_cards(m, n_carriers)
    alert_json = _array_of(alerts, F.col("card"), F.col("sort")).select(F.to_json("a", opts).alias("j"))
    carrier_json = _array_of(carriers, F.col("card"), F.col("sort")).select(
        F.to_json("a", opts).alias("j"))
    top = reports.top_parties(spark, base_dir, TOP_PARTIES_SHOWN)
    top_json = _array_of(top, F.struct(F.col("party").alias("label"), F.col("carriers").alias("value")),
                         F.col("rank")).select(F.to_json("a", opts).alias("j"))
    types = reports.secured_type_totals(spark, base_dir)
    types_json = types.agg(F.to_json(F.map_from_entries(F.collect_list(
        F.struct("type", "sum_carriers"))), opts).alias("j"))
    cov = reports.registry_coverage(spark, base_dir)
    state_json = cov.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(
        "code", F.struct(F.col("carriers").alias("total"),
                         (F.col("found") + F.col("not_found") + F.col("error")).alias("scraped"),
                         "pct", "found", F.col("not_found").alias("notFound"),
                         F.col("error").alias("errors"), F.col("last_scraped").alias("lastScrapedAt"))))), opts).alias("j"))
    sample = searchable_sample(spark, base_dir, n_search)
    entries = search_entries(spark, base_dir, sample, as_of)
    search_json = _array_of(entries, F.struct("name", "dot", "filings"), F.col("pos")).select(
        F.to_json("a", opts).alias("j"))
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).isoformat()
    members = [("metrics", metrics), ("alerts", alert_json), ("carriers", carrier_json),
               ("topParties", top_json), ("securedTypes", types_json), ("stateStats", state_json),
               ("uccSearch", search_json)]
    parts = None
    for i, (name, df) in enumerate(members):
        row = df.select(_member(name, i, F.col("j")).alias("m"))
        parts = row if parts is None else parts.unionByName(row)
    parts = parts.unionByName(spark.range(1).select(
        _member("generatedAt", len(members), json_string(F.lit(stamp))).alias("m")))
    # Eight one-row members gathered into one document.
    doc = parts.agg(F.array_sort(F.collect_list("m")).alias("ms")).select(F.concat(
        F.lit("{"), F.array_join(F.transform("ms", lambda x: F.concat(
            json_string(x.getField("name")), F.lit(":"), x.getField("json"))), ","),
        F.lit("}")).alias("value"))
    root = out_dir or new_work_dir(spark, "dashboard")
    path = os.path.join(root, "dashboard_json")
    doc.coalesce(1).write.mode("overwrite").text(path)
    return spark.read.option("multiLine", True).json(path)
