"""The one-row-per-carrier master: census columns plus lien status, the
representative filing, priority, rank and notes.

The plan scores on narrow frames and attaches the wide census columns last.
All filing-side work (representative choice and counts) is one grouped
aggregation over the filings, pre-aggregated on the map side, so a carrier that
holds a third of all liens never lands whole in one task. The joins are all on
``dot_number``; adaptive execution turns a side into a broadcast only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienlens.functions.dates import mdy_to_date
from lienlens.functions.numbers import fleet_units
from lienlens.functions.priority import (
    MASTER_ERROR, NO_DATA, is_active, legacy_rank, priority_rank,
)
from lienlens.functions.text import py_strip
from lienlens.schema import CARRIER_COLUMNS, MASTER_EXTRA_COLUMNS

KEY = "dot_number"
COVERED_REGISTRIES: tuple[str, ...] = ("FL", "CA")
AS_OF = dt.date(2027, 1, 1)
NOTES_ERROR_CHARS = 200

# Filing fields the master shows from the representative filing.
REP_FIELDS = [
    "id", "alert_priority", "ucc_number", "date_filed", "expires_date", "days_to_expiry",
    "secured_party", "secured_party_type", "filing_status", "state_registry",
]


def _status(c: str = "filing_status") -> Column:
    return F.lower(py_strip(c))


def matched(filings: DataFrame) -> DataFrame:
    """Filing rows that are liens (not empty-search markers)."""
    return filings.where(F.col("match_found") == 1)


def representative_order(status: str | Column = "filing_status",
                         days: str | Column = "days_to_expiry", seq: str | Column = "id") -> Column:
    """Sort key of the representative filing (smallest wins).

    Tier 0: active and dated, fewest days. Tier 1: other active. Tier 2: the
    rest, most days first, undated last. Ties go to the lowest ``seq``.
    """
    d = F.col(days) if isinstance(days, str) else days
    active = is_active(status)
    tier = F.when(active & d.isNotNull(), 0).when(active, 1).otherwise(2)
    key = F.when(tier == 0, d).when(tier == 2, -d)
    return F.struct(tier.alias("tier"), key.isNull().alias("undated"), key.alias("k"),
                    (F.col(seq) if isinstance(seq, str) else seq).alias("seq"))


def filing_aggregates(filings: DataFrame) -> DataFrame:
    """Per carrier with liens: representative filing, lien counts."""
    m = matched(filings)
    rep = F.min(F.struct(representative_order().alias("o"),
                         *[F.col(c) for c in REP_FIELDS])).alias("rep")
    st = _status()
    return m.groupBy(KEY).agg(
        rep,
        F.count(F.lit(1)).cast("int").alias("n_filings"),
        F.count_if(st == "filed").cast("int").alias("n_filed"),
        F.count_if(st == "lapsed").cast("int").alias("n_lapsed"),
    )


def representative_filing(filings: DataFrame) -> DataFrame:
    agg = filing_aggregates(filings)
    return agg.select(KEY, F.col("rep.id").alias("id"), F.col("rep.o.tier").cast("int").alias("tier"))


def filing_counts(filings: DataFrame) -> DataFrame:
    return filing_aggregates(filings).select(KEY, "n_filings", "n_filed", "n_lapsed")


def representative_legacy(filings: DataFrame) -> DataFrame:
    """First 'filed' filing by id, else the first filing."""
    m = matched(filings)
    not_filed = F.coalesce(_status() != "filed", F.lit(True))
    return m.groupBy(KEY).agg(F.min(F.struct(not_filed.alias("nf"), F.col("id"))).alias("r")).select(
        KEY, F.col("r.id").alias("id"))


def _blank_null(c: Column) -> Column:
    return F.when(c != "", c)


def master_status_columns(log_status: Column, rep_priority: Column, has_rep: Column,
                          n_filings: Column, n_filed: Column, n_lapsed: Column,
                          error_msg: Column, state: Column,
                          covered: Iterable[str] = COVERED_REGISTRIES) -> list[Column]:
    """Published priority, ``ucc_found`` and ``notes`` from the log status and filings."""
    found_ok = (log_status == "found") & has_rep
    priority = (F.when(log_status == "error", F.lit(MASTER_ERROR))
                .when(log_status == "not_found", F.lit("P1"))
                .when(found_ok, F.coalesce(F.when(rep_priority != "", rep_priority), F.lit("P4")))
                .when(log_status == "found", F.lit(MASTER_ERROR))
                .otherwise(F.lit(NO_DATA)))
    st = F.coalesce(state, F.lit(""))
    ucc_found = (F.when(log_status == "error", F.lit(MASTER_ERROR))
                 .when(log_status == "not_found", F.lit("No"))
                 .when(found_ok, F.lit("Sí"))
                 .when(log_status == "found", F.lit(MASTER_ERROR))
                 .when(st == "", F.lit(NO_DATA))
                 .otherwise(F.format_string(NO_DATA + " (%s)", st)))
    n = F.coalesce(n_filings, F.lit(0))
    notes = (F.when(log_status == "error", F.coalesce(F.substring(error_msg, 1, NOTES_ERROR_CHARS), F.lit("")))
             .when(log_status == "not_found", F.lit(""))
             .when(found_ok & (n > 1), F.format_string("%d filings (%d filed, %d lapsed)",
                                                        n, F.coalesce(n_filed, F.lit(0)),
                                                        F.coalesce(n_lapsed, F.lit(0))))
             .when(found_ok, F.lit(""))
             .when(log_status == "found", F.lit("found sin filings en ucc_filings"))
             .when(st.isin(*list(covered)), F.lit(""))
             .otherwise(F.format_string("%s sin scraper UCC", st)))
    return [priority.alias("priority"), ucc_found.alias("ucc_found"), notes.alias("notes")]


def build_master(carriers: DataFrame, log: DataFrame, filings: DataFrame,
                 covered: Iterable[str] = COVERED_REGISTRIES,
                 carrier_columns: Iterable[str] | None = None) -> DataFrame:
    """Master rows: carriers left-joined to their log row and filing aggregates.

    ``carriers`` must hold one row per carrier; the output has the carrier
    columns followed by the 17 master columns.
    """
    ccols = list(carrier_columns) if carrier_columns is not None else [
        c for c in CARRIER_COLUMNS if c in carriers.columns]
    lg = log.select(KEY, F.col("status").alias("_log_status"), F.col("scraped_at").alias("_log_at"),
                    F.col("error_msg").alias("_log_error"))
    agg = filing_aggregates(filings)
    j = carriers.select(*ccols).join(lg, KEY, "left").join(agg, KEY, "left")
    rep = F.col("rep")
    pr, found, notes = master_status_columns(
        F.col("_log_status"), rep.getField("alert_priority"), rep.isNotNull(),
        F.col("n_filings"), F.col("n_filed"), F.col("n_lapsed"), F.col("_log_error"),
        F.col("phy_state"), covered)
    power = F.col("power_units") if "power_units" in ccols else F.lit(None).cast("bigint")
    truck = F.col("truck_units") if "truck_units" in ccols else F.lit(None).cast("bigint")
    expires = _blank_null(rep.getField("expires_date"))
    extra = {
        "units": fleet_units(power, truck),
        "priority": pr,
        "prio_rank": priority_rank(pr),
        "ucc_found": found,
        "ucc_number": _blank_null(rep.getField("ucc_number")),
        "date_filed": _blank_null(rep.getField("date_filed")),
        "expires_date": expires,
        "expires_date_iso": mdy_to_date(expires),
        "days_to_expiry": rep.getField("days_to_expiry").cast("int"),
        "secured_party": _blank_null(rep.getField("secured_party")),
        "secured_party_type": _blank_null(rep.getField("secured_party_type")),
        "filing_status": _blank_null(rep.getField("filing_status")),
        "state_registry": _blank_null(rep.getField("state_registry")),
        "n_filings": F.coalesce(F.col("n_filings"), F.lit(0)).cast("int"),
        "scraped_at": F.col("_log_at"),
        "notes": notes,
        "search_name": F.upper(F.coalesce(F.col("legal_name"), F.lit(""))),
    }
    return j.select(*ccols, *[extra[c].alias(c) for c in MASTER_EXTRA_COLUMNS])


def live_days(as_of: dt.date | str = AS_OF) -> Column:
    """Days to expiry against ``as_of``; the frozen days when the expiry is unknown."""
    return F.coalesce(F.date_diff(F.col("expires_date_iso"), F.lit(str(as_of)).cast("date")),
                      F.col("days_to_expiry")).cast("int")


def with_live_days(master: DataFrame, as_of: dt.date | str = AS_OF) -> DataFrame:
    return master.withColumn("days", live_days(as_of))


# Column order of the legacy master.
LEGACY_COLUMNS = [
    "alert_priority", "phy_state", "dot_number", "legal_name", "dba_name",
    "classdef", "carrier_operation", "phone", "cell_phone", "email_address",
    "company_officer_1", "phy_city", "phy_street", "phy_zip", "power_units",
    "truck_units", "fleetsize", "total_drivers", "safety_rating", "mcs150_date",
    "ucc_found", "ucc_number", "date_filed", "expires_date",
    "secured_party", "days_to_expiry", "notes",
]
LEGACY_COVERED: tuple[str, ...] = ("FL",)


def build_master_legacy(display: DataFrame, log: DataFrame, filings: DataFrame,
                        covered: Iterable[str] = LEGACY_COVERED) -> DataFrame:
    """Legacy 27-column master over display values (all text but ``days_to_expiry``).

    The representative is the first lien whose stripped status lower-cases to
    'filed', else the first lien (by id); lien columns are blank unless the
    lookup found liens; ``prio_rank`` is the legacy rank (P2a second, Error
    and no-data last). ``display`` holds the carrier display columns by name.
    """
    m = matched(filings)
    raw_status = F.lower(F.coalesce(py_strip("filing_status"), F.lit("")))
    fields = ["alert_priority", "ucc_number", "date_filed", "expires_date", "secured_party",
              "days_to_expiry"]
    rep = m.groupBy(KEY).agg(
        F.min(F.struct((raw_status != "filed").alias("nf"), F.col("id"),
                       *[F.col(c) for c in fields])).alias("r"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.count_if(raw_status == "filed").cast("int").alias("n_filed"),
        F.count_if(raw_status == "lapsed").cast("int").alias("n_lapsed"))
    lg = log.select(KEY, F.col("status").alias("_st"), F.col("error_msg").alias("_err"))
    j = display.join(lg, KEY, "left").join(rep, KEY, "left")
    st, state = F.col("_st"), F.coalesce(F.col("phy_state"), F.lit(""))
    err, nf = st == "error", st == "not_found"
    looked, has = st.isNotNull(), F.col("r").isNotNull()
    found = looked & ~err & ~nf & has

    def lien(field: str) -> Column:
        return F.when(found, F.coalesce(F.col(f"r.{field}"), F.lit(""))).otherwise(F.lit(""))

    priority = (F.when(err, F.lit(MASTER_ERROR)).when(nf, F.lit("P1"))
                .when(found, F.coalesce(F.when(F.col("r.alert_priority") != "",
                                               F.col("r.alert_priority")), F.lit("P4")))
                .when(looked, F.lit(MASTER_ERROR)).otherwise(F.lit(NO_DATA)))
    ucc_found = (F.when(err, F.lit(MASTER_ERROR)).when(nf, F.lit("No")).when(found, F.lit("Sí"))
                 .when(looked, F.lit(MASTER_ERROR))
                 .when(state != "", F.format_string(NO_DATA + " (%s)", state))
                 .otherwise(F.lit(NO_DATA)))
    notes = (F.when(err, F.coalesce(F.substring("_err", 1, NOTES_ERROR_CHARS), F.lit("")))
             .when(nf, F.lit(""))
             .when(found & (F.col("n") > 1),
                   F.format_string("%d filings (%d filed, %d lapsed)", "n", "n_filed", "n_lapsed"))
             .when(found, F.lit(""))
             .when(looked, F.lit("found sin filings en ucc_filings"))
             .when(state.isin(*list(covered)), F.lit(""))
             .otherwise(F.format_string("%s sin scraper UCC", state)))
    values = {
        "alert_priority": priority, "ucc_found": ucc_found, "notes": notes,
        "ucc_number": lien("ucc_number"), "date_filed": lien("date_filed"),
        "expires_date": lien("expires_date"), "secured_party": lien("secured_party"),
        "days_to_expiry": F.when(found, F.col("r.days_to_expiry")).cast("int"),
        "phy_state": state, "dot_number": F.coalesce(F.col(KEY), F.lit("")),
    }
    cols = [values.get(c, F.coalesce(F.col(c), F.lit(""))).alias(c) for c in LEGACY_COLUMNS]
    return j.select(*cols, legacy_rank(priority).alias("prio_rank"))
