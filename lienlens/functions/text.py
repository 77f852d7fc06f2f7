"""Text cleaning expressions, all JVM-side column functions.

"Strip" follows Python's ``str.strip``: Unicode whitespace (tabs and no-break
spaces included) plus the four ASCII separator controls. Spark's one-argument
``trim`` only removes spaces, so ``btrim`` is given the whole set; it is a
plain character scan, far cheaper than a regular expression on wide rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, in code-point order.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
# The same set as a regular-expression class: Java's Unicode \s plus \x1c-\x1f.
_SPACE = r"[\s\x1c-\x1f]"
_SPACE_RUN_RE = rf"(?U){_SPACE}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: str | Column) -> Column:
    """Remove leading and trailing whitespace the way Python's strip does."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Strip; an empty result becomes NULL."""
    s = py_strip(c)
    return F.when(s != "", s)


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or only whitespace."""
    return F.coalesce(py_strip(c) == "", F.lit(True))


def strip_or_null_empty(c: str | Column) -> Column:
    """Text typing of census columns: '' becomes NULL, anything else is stripped.

    Whitespace alone strips to '' and stays '' (only a truly empty value is NULL).
    """
    col = _col(c)
    return F.when(col != "", py_strip(col))


def standardize_name(c: str | Column) -> Column:
    """Upper-case, collapse whitespace runs to one space, strip; NULL becomes ''."""
    col = F.upper(_col(c))
    return F.coalesce(py_strip(F.regexp_replace(col, _SPACE_RUN_RE, " ")), F.lit(""))


def match_key(c: str | Column) -> Column:
    """Name key for linkage: upper-case, non A-Z0-9 runs to one space, strip; NULL gives ''."""
    key = F.trim(F.regexp_replace(F.upper(_col(c)), "[^A-Z0-9]+", " "))
    return F.coalesce(key, F.lit(""))


def format_phone(c: str | Column) -> Column:
    """10 digits, or 11 starting with 1, become '(AAA) BBB-CCCC'; else the stripped text."""
    col = _col(c)
    digits = F.regexp_replace(col, r"[^0-9]", "")
    ten = F.when(F.length(digits) == 10, digits).when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10))
    formatted = F.concat(F.lit("("), F.substring(ten, 1, 3), F.lit(") "),
                         F.substring(ten, 4, 3), F.lit("-"), F.substring(ten, 7, 4))
    return F.when(col.isNull(), F.lit("")).when(ten.isNotNull(), formatted).otherwise(py_strip(col))


def format_census_date(c: str | Column) -> Column:
    """Stripped 'YYYYMMDD' becomes 'MM/DD/YYYY' with no calendar check; else stripped text."""
    s = py_strip(_col(c))
    return F.coalesce(F.regexp_replace(s, r"^([0-9]{4})([0-9]{2})([0-9]{2})$", "$2/$3/$1"), F.lit(""))


def split_last(c: str | Column, sep: str = " - ") -> tuple[Column, Column]:
    """Split at the last occurrence of ``sep``: (before, after), after '' without one.

    A NULL input gives (NULL, '').
    """
    col = _col(c)
    has = F.instr(col, sep) > 0
    pattern = r"(?s)^(.*)" + _regex_quote(sep) + r"(.*)$"
    name = F.when(has, F.regexp_extract(col, pattern, 1)).otherwise(col)
    location = F.when(has, F.regexp_extract(col, pattern, 2)).otherwise(F.lit(""))
    return name, location


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def cut(c: str | Column, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(_col(c), 1, n)


def join_non_empty(parts: list[Column], sep: str = ", ") -> Column:
    """Join the non-NULL, non-empty parts with ``sep`` ('' when none)."""
    return F.concat_ws(sep, *[F.nullif(p, F.lit("")) for p in parts])
