"""Column expressions checked row by row against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from lienlens.functions import (
    format_census_date, format_phone, lenient_long, match_key, mdy_to_date,
    pct_half_even, priority_rank, py_strip, split_last, standardize_name, strict_long,
)
from lienlens.functions.priority import priority_from_counts

# Odd text values of the kind the census carries (made up for the test).
ODD_TEXT = [None, "", " ", "\t", "abc", "  ACME  TRUCKING\tLLC ", "ñandú  cargo", " X　",
            "&-&", "A" * 450, "x\x1cy\x1f", "line\nbreak ", "3.0", "-3.7", " 12", "12.7", "A",
            "3500000000", "99999999999999999999", "1e3", ".5", "+7", "--1"]


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _collect(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strip_and_names(spark):
    df = _one_col(spark, ODD_TEXT)
    assert _collect(df, py_strip("v")) == [None if v is None else v.strip() for v in ODD_TEXT]
    want = ["" if v is None else re.sub(r"\s+", " ", v.upper()).strip() for v in ODD_TEXT]
    assert _collect(df, standardize_name("v")) == want


def _lenient(v):
    if v is None:
        return None
    s = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    n = int(float(s))
    return n if -2**63 <= n < 2**63 else None


def _strict(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return None
    n = int(v.strip())
    return n if -2**63 <= n < 2**63 else None


def test_quantities(spark):
    df = _one_col(spark, ODD_TEXT)
    assert _collect(df, lenient_long("v")) == [_lenient(v) for v in ODD_TEXT]
    assert _collect(df, strict_long("v")) == [_strict(v) for v in ODD_TEXT]


def _phone(v):
    if v is None:
        return ""
    d = re.sub(r"[^0-9]", "", v)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    if len(d) == 10:
        return f"({d[:3]}) {d[3:6]}-{d[6:]}"
    return v.strip()


def test_phones(spark):
    values = [None, "", "3055551234", "13055551234", "305-555-1234", "(305) 555 1234", "5551234   ",
              "23055551234", " 1-305-555-1234 "]
    assert _collect(_one_col(spark, values), format_phone("v")) == [_phone(v) for v in values]


def test_dates(spark):
    census = [None, "", "20240115", " 20240115 ", "20241399", "20240115 1200"]
    want = ["", "", "01/15/2024", "01/15/2024", "13/99/2024", "20240115 1200"]
    assert _collect(_one_col(spark, census), format_census_date("v")) == want
    mdy = [None, "", "1/5/2025", "01/05/2025", "02/30/2024", "1/5/25", " 12/31/2026 "]
    want_d = [None, None, dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, dt.date(2026, 12, 31)]
    assert _collect(_one_col(spark, mdy), mdy_to_date("v")) == want_d


def test_match_key_and_split(spark):
    values = [None, "Acme-Trucking, LLC", "  a  b  ", "ÑANDU CARGO - MIAMI, FL", "NO SEP", "A - B - C, FL"]
    keys = ["" if v is None else re.sub(r"[^A-Z0-9]+", " ", v.upper()).strip() for v in values]
    assert _collect(_one_col(spark, values), match_key("v")) == keys
    df = _one_col(spark, values)
    name, loc = split_last("v")
    got = [tuple(r) for r in df.select(name, loc).collect()]
    want = [(None, "") if v is None else ((v.rsplit(" - ", 1)[0], v.rsplit(" - ", 1)[1])
                                         if " - " in v else (v, "")) for v in values]
    assert got == want


def test_priority_rules(spark):
    cases = [(0, 0, None), (2, 0, None), (2, 1, None), (1, 1, -5), (1, 1, 30), (1, 1, 31),
             (1, 1, 60), (1, 1, 61), (1, 1, 365), (1, 1, 366), (None, None, None)]
    df = spark.createDataFrame(cases, "n int, a int, d int")
    got = _collect(df, priority_from_counts(F.col("n"), F.col("a"), F.col("d")))
    assert got == ["P1", "P2a", "P4", "P2b", "P2b", "P2c", "P2c", "P3", "P3", "P4", "P1"]
    labels = ["P1", "P2b", "P2c", "P2a", "P3", "P4", "Error", None, "p1"]
    assert _collect(_one_col(spark, labels), priority_rank("v")) == [0, 1, 2, 3, 4, 5, 9, 9, 9]


def test_percent_rounds_half_even(spark):
    cases = [(1, 8), (1, 3), (0, 0), (5, 0), (1, 16), (3, 16), (7, 7), (1, 400)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = _collect(df, pct_half_even(F.col("n"), F.col("d")))
    want = [0.0 if d == 0 else round(100 * n / d, 1) for n, d in cases]
    assert got == want
