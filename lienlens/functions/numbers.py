"""Parsing of census quantities held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lienlens.functions.text import _col, py_strip

# A decimal number: sign, digits, optional fraction, optional exponent.
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER_RE = r"^[+-]?[0-9]+$"


def lenient_long(c: str | Column) -> Column:
    """Strip, read a decimal number, truncate toward zero; NULL if unreadable or beyond 64 bits.

    Without an exponent the digits before the point are the result, so large numbers stay exact.
    """
    s = py_strip(c)
    whole = F.substring_index(s, ".", 1)
    exact = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    # try_cast of a double to bigint truncates toward zero and gives NULL on overflow.
    return F.when(s.rlike(_DECIMAL_RE), F.when(F.lower(s).contains("e"), s.try_cast("double").try_cast("bigint")).otherwise(exact))


def strict_long(c: str | Column) -> Column:
    """Strip; NULL unless the text is an optional sign and digits that fit in 64 bits."""
    s = py_strip(c)
    return F.when(s.rlike(_INTEGER_RE), s).try_cast("bigint")


def fleet_units(power: str | Column, truck: str | Column) -> Column:
    """Power units unless NULL or 0, else truck units, else 0."""
    p, t = _col(power), _col(truck)
    return F.coalesce(F.when(p != 0, p), t, F.lit(0).cast("bigint"))


def pct_half_even(num: Column, den: Column, scale: int = 1) -> Column:
    """100 * num / den rounded half-even to ``scale`` decimals; 0 when den is 0.

    The ratio is scaled to a whole number first so that the rounding works on the
    exact decimal value rather than on a binary double.
    """
    scaled = num.cast("bigint") * F.lit(100 * 10 ** scale)
    d = den.cast("bigint")
    q = F.floor(F.try_divide(scaled, d)).cast("bigint")
    r = scaled - q * d
    rounded = (F.when(2 * r > d, q + 1)
               .when((2 * r == d) & (q % 2 != 0), q + 1)
               .otherwise(q))
    return F.when(d == 0, F.lit(0.0)).otherwise(rounded / F.lit(float(10 ** scale)))
