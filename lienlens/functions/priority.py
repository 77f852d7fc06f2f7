"""Lien-expiry priority rules.

A carrier's priority says whether it already has a lender and how soon the
lien expires. Missing data is never read as a missing lien: only a successful
empty search yields ``P1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lienlens.functions.text import _col, py_strip

# Published sort rank of each priority label; any other label ranks 9.
PRIORITY_RANK: dict[str, int] = {"P1": 0, "P2b": 1, "P2c": 2, "P2a": 3, "P3": 4, "P4": 5}
UNRANKED = 9

# Legacy spreadsheet rank (P2a second; Error and no-data last but one and last).
LEGACY_RANK: dict[str, int] = {
    "P1": 0, "P2a": 1, "P2b": 2, "P2c": 3, "P3": 4, "P4": 5, "Error": 6, "Sin datos": 7,
}

# Day thresholds of the active-lien bands.
P2B_MAX_DAYS = 30
P2C_MAX_DAYS = 60
P3_MAX_DAYS = 365

# Statuses that mean a lien is in force (FL 'filed', CA 'active').
ACTIVE_STATUSES = ("filed", "active")

# Labels the master publishes.
NO_DATA = "Sin datos"
MASTER_ERROR = "Error"
LOOKUP_ERROR = "ERROR"


def priority_rank(c: str | Column) -> Column:
    """Label to rank (exact, case-sensitive); unknown and NULL give 9, as smallint."""
    mapping = F.create_map(*[x for k, v in PRIORITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit(UNRANKED)).cast("smallint")


def legacy_rank(c: str | Column) -> Column:
    mapping = F.create_map(*[x for k, v in LEGACY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit(UNRANKED)).cast("smallint")


def is_active(status: str | Column) -> Column:
    """Stripped, lower-cased status is 'filed' or 'active' (NULL counts as not active)."""
    return F.coalesce(F.lower(py_strip(status)).isin(*ACTIVE_STATUSES), F.lit(False))


def priority_from_counts(n_filings: Column, n_active: Column, min_active_days: Column) -> Column:
    """Priority of a lookup from the aggregates of its filings.

    none -> P1; none active -> P2a; no dated active -> P4; least active days
    d: d<=30 P2b (already past expiry included), d<=60 P2c, d<=365 P3, else P4.
    """
    d = min_active_days
    return (F.when(F.coalesce(n_filings, F.lit(0)) == 0, F.lit("P1"))
            .when(F.coalesce(n_active, F.lit(0)) == 0, F.lit("P2a"))
            .when(d.isNull(), F.lit("P4"))
            .when(d <= P2B_MAX_DAYS, F.lit("P2b"))
            .when(d <= P2C_MAX_DAYS, F.lit("P2c"))
            .when(d <= P3_MAX_DAYS, F.lit("P3"))
            .otherwise(F.lit("P4")))


def priority_aggregates(status: str | Column, days: str | Column) -> list[Column]:
    """Aggregate expressions (n, n_active, min_days) feeding :func:`priority_from_counts`."""
    active = is_active(status)
    return [
        F.count(F.lit(1)).cast("int").alias("n_filings_"),
        F.count_if(active).cast("int").alias("n_active"),
        F.min(F.when(active, _col(days))).cast("int").alias("min_days"),
    ]
