"""Date parsing for registry text dates. Invalid input gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lienlens.functions.text import _col, py_strip

_MDY_RE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def mdy_to_date(c: str | Column) -> Column:
    """Stripped 'M/D/YYYY' (one or two digit month and day, four-digit year) to a date.

    NULL when blank, not a calendar date ('02/30/2024') or with a two-digit year.
    """
    s = py_strip(c)
    return F.try_to_date(F.when(s.rlike(_MDY_RE), s), "M/d/yyyy")


def expiry_to_date(c: str | Column, registry: str | Column) -> Column:
    """Expiry text to a date: M/D/YYYY; FL also tries yyyyMMdd, M-D-YYYY and YYYY-M-D."""
    s = py_strip(c)
    mdy = mdy_to_date(s)
    fl = F.coalesce(
        F.try_to_date(F.when(s.rlike(r"^[0-9]{8}$"), s), "yyyyMMdd"),
        F.try_to_date(F.when(s.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), s), "M-d-yyyy"),
        F.try_to_date(F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), s), "yyyy-M-d"),
    )
    return F.coalesce(mdy, F.when(_col(registry) == "FL", fl))


def iso_to_mdy(c: str | Column) -> Column:
    """First 10 characters of an ISO time as a year-month-day date, written MM/DD/YYYY.

    No time-zone shift; '' when NULL, blank or invalid.
    """
    head = F.substring(py_strip(c), 1, 10)
    d = F.try_to_date(F.when(head.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), head), "yyyy-M-d")
    return F.coalesce(F.date_format(d, "MM/dd/yyyy"), F.lit(""))


def utc_date_of(ts_text: str | Column) -> Column:
    """Calendar date of an ISO-8601 UTC text timestamp (its first 10 characters)."""
    head = F.substring(_col(ts_text), 1, 10)
    return F.try_to_date(F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head), "yyyy-MM-dd")


def iso_to_timestamp(ts_text: str | Column) -> Column:
    """ISO-8601 text with offset to a timestamp (NULL when unreadable)."""
    return F.try_to_timestamp(_col(ts_text))
