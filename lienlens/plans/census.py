"""Census jobs: refresh the carriers table, the census watermark, merges,
cleaning views, CSV round trip, display exports and state reports."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from lienlens.functions.numbers import fleet_units as units_of
from lienlens.functions.numbers import lenient_long, pct_half_even, strict_long
from lienlens.functions.text import (
    format_census_date, format_phone, match_key, py_strip, standardize_name,
)
from lienlens.operators import census as oc
from lienlens.operators.ordering import with_position
from lienlens.plans.common import (
    carriers, sql_active_raw, sql_latest, sql_lenient, sql_name, sql_strip, sql_typed, sql_typed_carriers,
)
from lienlens.schema import (
    CARRIER_COLUMNS, CARRIER_PREVIEW_COLUMNS, CENSUS_COLUMNS, QUANTITY_COLUMNS,
    RAW_PREVIEW_COLUMNS,
)
from lienlens.session import new_work_dir, write_once
from lienlens.sources import buckets as store
from lienlens.sources import census_api, census_csv, tables

CARRIERS = "carriers"
CARRIER_BUCKETS = 8  # some 100 MB each for a national census

# ------------------------------------------------------------------ refresh


def write_carriers(df: DataFrame, path: str) -> None:
    """Write the carriers table partitioned by state."""
    df.write.mode("overwrite").partitionBy("phy_state").parquet(path)


def census_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   cap: str | None = None, pulled_at: str | None = None) -> DataFrame:
    """Apply the incremental pull to the full pull, write carriers, then advance the watermark.

    The watermark is written only after the carriers table is, so a failed
    write never moves it past data that was not stored. Re-running with the same
    inputs writes the same rows.
    """
    root = out_dir or new_work_dir(spark, "census_refresh")
    raw, delta = tables.census_raw(spark, base_dir), tables.census_delta(spark, base_dir)
    state = tables.pull_state(spark, base_dir)
    carriers_path = os.path.join(root, "carriers")
    write_carriers(oc.refresh_carriers(raw, delta), carriers_path)
    stamp = F.lit(pulled_at) if pulled_at else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    wm = oc.new_watermark(delta, state, cap).select(
        "last_max_date", stamp.alias("last_pull_at"), "total_rows")
    wm.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, "pull_state"))
    return spark.read.parquet(carriers_path).select(*CARRIER_PREVIEW_COLUMNS)


def census_watermark(spark: SparkSession, base_dir: str, cap: str | None = None) -> DataFrame:
    delta, state = tables.census_delta(spark, base_dir), tables.pull_state(spark, base_dir)
    return oc.new_watermark(delta, state, cap)


def census_delta_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows an incremental refresh would bring (raw date text at or after the watermark)."""
    delta, state = tables.census_delta(spark, base_dir), tables.pull_state(spark, base_dir)
    return oc.since_watermark(delta, state).agg(F.count("*").alias("n"))


def census_since_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    delta, state = tables.census_delta(spark, base_dir), tables.pull_state(spark, base_dir)
    return oc.since_watermark(delta, state).select(*RAW_PREVIEW_COLUMNS)


def census_delta_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged full census file (delta keys replace base rows); written with all 147 columns."""
    root = out_dir or new_work_dir(spark, "census_merge")
    merged = oc.merge_delta_raw(tables.census_raw(spark, base_dir), tables.census_delta(spark, base_dir))
    path = os.path.join(root, "census")
    merged.select(*CENSUS_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*RAW_PREVIEW_COLUMNS)


def active_carriers(spark: SparkSession, base_dir: str,
                    states: Sequence[str] = oc.COVERED_STATES) -> DataFrame:
    return oc.active_raw(tables.census_raw(spark, base_dir), states).select(*RAW_PREVIEW_COLUMNS)


def carriers_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw row typed into the carriers schema (shown: the ten main columns)."""
    return oc.type_carriers(tables.census_raw(spark, base_dir)).select(*CARRIER_PREVIEW_COLUMNS)


def upsert_carriers(spark: SparkSession, root: str, delta_raw: DataFrame) -> None:
    """Brings an incremental pull into the stored carriers; only buckets of its carriers are rewritten."""
    incoming = write_once(oc.carriers_from_census(delta_raw), "carrier_delta")
    numbers = store.touched_buckets(spark, root, incoming.select("dot_number"))
    held = store.read_table(spark, root, CARRIERS, numbers)
    store.replace_buckets(spark, root, {CARRIERS: oc.upsert_by_key(held, incoming)}, "dot_number", numbers)


def carrier_keyed_upsert(spark: SparkSession, base_dir: str, root: str | None = None,
                         buckets: int = CARRIER_BUCKETS) -> DataFrame:
    """Upsert the typed incremental pull into the carriers stored in buckets under ``root``.

    Without stored carriers, they are first made from the full pull, with the incremental one applied.
    """
    root = root or os.path.join(new_work_dir(spark, "carrier_upsert"), CARRIERS)
    delta = tables.census_delta(spark, base_dir)
    if store.store_exists(spark, root):
        upsert_carriers(spark, root, delta)
    else:
        rows = oc.refresh_carriers(tables.census_raw(spark, base_dir), delta)
        store.create_store(spark, root, {CARRIERS: rows}, "dot_number", buckets)
    return store.read_table(spark, root, CARRIERS).select(*CARRIER_PREVIEW_COLUMNS)


def carrier_insert_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add carriers named in lookups but missing from carriers; existing rows win."""
    base = carriers(spark, base_dir, ["legal_name", "phy_state"])
    resp = tables.registry_responses(spark, base_dir)
    named = resp.groupBy("dot_number").agg(
        F.max(F.struct("scraped_at", "legal_name_searched", "state_registry")).alias("r")).select(
        "dot_number", F.col("r.legal_name_searched").alias("legal_name"),
        F.col("r.state_registry").alias("phy_state"))
    new = named.join(base.select("dot_number"), "dot_number", "left_anti")
    return base.select("dot_number", "legal_name", "phy_state").unionByName(new)


def census_csv_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or new_work_dir(spark, "census_csv")
    path = os.path.join(root, "census_csv")
    census_csv.write_census_csv(tables.census_raw(spark, base_dir).select(*CENSUS_COLUMNS), path)
    back = census_csv.read_census_csv(spark, path)
    return back.select("dot_number", "legal_name", "dba_name", "phy_city", "phy_street", "phone",
                       "email_address", "company_officer_1", "crgo_cargoothr_desc",
                       "docket3_status_code")


# ------------------------------------------------------------------ cleaning views


def standardize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", "legal_name", standardize_name("legal_name").alias("name"))


def standardize_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", "phone", format_phone("phone").alias("phone_fmt"))


def format_census_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", "mcs150_date", format_census_date("mcs150_date").alias("mcs150_fmt"))


def type_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", "power_units", lenient_long("power_units").alias("lenient"),
                      strict_long("power_units").alias("strict"))


def fleet_units(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", units_of(lenient_long("power_units"),
                                             lenient_long("truck_units")).alias("units"))


def build_match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = tables.census_raw(spark, base_dir)
    return raw.select("dot_number", "legal_name", match_key("legal_name").alias("match_key"))


def schema_widen(spark: SparkSession, base_dir: str, narrow_width: int = 20) -> DataFrame:
    """An older, narrower extract unioned by name with the full table; missing columns NULL."""
    raw = tables.census_raw(spark, base_dir)
    narrow = raw.select(*CENSUS_COLUMNS[:narrow_width])
    widened = narrow.unionByName(raw, allowMissingColumns=True).select(*CENSUS_COLUMNS)
    return widened.select(*RAW_PREVIEW_COLUMNS)


# ------------------------------------------------------------------ display and exports

# Display columns of the per-state export: (column, header), in sheet order.
DISPLAY_COLUMNS: list[tuple[str, str]] = [
    ("dot_number", "DOT #"), ("legal_name", "Legal Name"), ("dba_name", "DBA"),
    ("status_code", "Status"), ("business_org_desc", "Org Type"), ("classdef", "Class"),
    ("carrier_operation", "Operation"), ("hm_ind", "HazMat"), ("phy_state", "State"),
    ("phy_city", "City"), ("phy_street", "Street"), ("phy_zip", "ZIP"), ("phone", "Phone"),
    ("cell_phone", "Cell"), ("email_address", "Email"), ("company_officer_1", "Officer 1"),
    ("company_officer_2", "Officer 2"), ("power_units", "Power Units"),
    ("truck_units", "Trucks"), ("fleetsize", "Fleet Size"), ("total_drivers", "Drivers"),
    ("total_cdl", "CDL Drivers"), ("safety_rating", "Safety Rating"),
    ("mcs150_date", "MCS-150 Date"), ("add_date", "Add Date"),
]

# Blank lien columns appended to every export row, filled in after lookups.
EXPORT_LIEN_COLUMNS: list[str] = [
    "ucc_found", "ucc_number", "date_filed", "expires_date", "secured_party",
    "days_to_expiry", "alert_priority", "notes",
]


def display_value(column: str) -> F.Column:
    """Display rule of one census column over raw text; NULL shows as ''."""
    raw = F.col(column)
    if column in ("legal_name", "dba_name"):
        return standardize_name(raw)
    if column in ("phone", "cell_phone"):
        return format_phone(raw)
    if column in ("mcs150_date", "add_date"):
        return format_census_date(raw)
    if column == "hm_ind":
        return (F.when(F.upper(raw) == "Y", F.lit("Sí"))
                .when(F.coalesce(raw, F.lit("")) != "", F.lit("No")).otherwise(F.lit("")))
    if column == "status_code":
        return F.when(F.upper(raw) == "A", F.lit("Activo")).otherwise(F.coalesce(raw, F.lit("")))
    return F.coalesce(py_strip(raw), F.lit(""))


def carriers_display_frame(raw: DataFrame, states: Iterable[str] = oc.COVERED_STATES) -> DataFrame:
    """One display row per active carrier (newest raw row), 25 relabelled columns."""
    rows = oc.latest_raw(oc.active_raw(raw, states), [c for c, _ in DISPLAY_COLUMNS])
    return rows.select(*[display_value(c).alias(h) for c, h in DISPLAY_COLUMNS],
                       F.col("mcs150_date").alias("_form_date"), F.col("dot_number").alias("_key"))


def carriers_display(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers_display_frame(tables.census_raw(spark, base_dir)).drop("_form_date", "_key")


def carrier_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one folder of header CSV files per non-empty state, newest form first.

    Rows are range-partitioned by (state, form date descending, key) and sorted
    within each task, so a large state is written by many tasks and its part
    files, read in name order, are already newest first.
    """
    root = out_dir or new_work_dir(spark, "carrier_export")
    path = os.path.join(root, "carriers_by_state")
    disp = carriers_display_frame(tables.census_raw(spark, base_dir))
    out = disp.select("*", *[F.lit("").alias(c) for c in EXPORT_LIEN_COLUMNS],
                      F.col("State").alias("sheet"))
    order = [F.col("sheet"), F.col("_form_date").desc_nulls_last(), F.col("_key")]
    (out.repartitionByRange(*order).sortWithinPartitions(*order).drop("_form_date", "_key")
     .write.mode("overwrite").partitionBy("sheet")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


# Export headers mapped back to carrier columns when an export is read again.
EXPORT_HEADER_MAP: dict[str, str] = {
    "DOT #": "dot_number", "Legal Name": "legal_name", "DBA": "dba_name", "Class": "classdef",
    "Operation": "carrier_operation", "State": "phy_state", "City": "phy_city",
    "Street": "phy_street", "ZIP": "phy_zip", "Phone": "phone", "Cell": "cell_phone",
    "Email": "email_address", "Officer 1": "company_officer_1", "Power Units": "power_units",
    "Trucks": "truck_units", "Fleet Size": "fleetsize", "Drivers": "total_drivers",
    "Safety Rating": "safety_rating", "MCS-150 Date": "mcs150_date",
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read per-state export folders back as carrier columns.

    Headers map back to column names, NULL becomes '', and a blank state is
    filled from the folder (partition) name.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
          .schema(_export_schema()).csv(path))
    cols = [F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in EXPORT_HEADER_MAP.items()]
    out = df.select(*cols, F.col("sheet"))
    return out.withColumn("phy_state", F.when(F.col("phy_state") == "", F.col("sheet"))
                          .otherwise(F.col("phy_state"))).drop("sheet")


def _export_schema():
    from pyspark.sql import types as T
    fields = [T.StructField(h, T.StringType()) for _, h in DISPLAY_COLUMNS]
    fields += [T.StructField(c, T.StringType()) for c in EXPORT_LIEN_COLUMNS]
    fields.append(T.StructField("sheet", T.StringType()))
    return T.StructType(fields)


def export_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export carriers per state, then read the exports back as carrier columns."""
    root = out_dir or new_work_dir(spark, "export_scan")
    carrier_export(spark, base_dir, root)
    return read_export(spark, os.path.join(root, "carriers_by_state"))


# ------------------------------------------------------------------ lists and reports


def recent_carriers(spark: SparkSession, base_dir: str, limit: int | None = None,
                    states: Sequence[str] = oc.COVERED_STATES) -> DataFrame:
    """Active raw rows of the covered states, by state then newest form first."""
    rows = oc.active_raw(tables.census_raw(spark, base_dir), states).select(
        "dot_number", "phy_state", "legal_name", "mcs150_date")
    order = [F.col("phy_state").asc(), F.col("mcs150_date").desc_nulls_last(),
             F.col("dot_number").asc(), F.col("legal_name").asc_nulls_last()]
    ranked = with_position(rows, order, limit)
    return ranked.select("pos", "dot_number", "phy_state", "legal_name", "mcs150_date")


def column_fill_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of carriers holding a value, for every carrier column (one pass, then unpivot)."""
    c = carriers(spark, base_dir)
    quantities = set(QUANTITY_COLUMNS)
    filled = [F.count_if(F.col(col).isNotNull() if col in quantities
                         else F.coalesce(F.col(col) != "", F.lit(False))).cast("bigint").alias(col)
              for col in CARRIER_COLUMNS]
    wide = c.agg(F.count(F.lit(1)).cast("bigint").alias("_total"), *filled)
    long = wide.unpivot("_total", CARRIER_COLUMNS, "column", "filled")
    return long.select("column", "filled", F.col("_total").alias("total"),
                       pct_half_even(F.col("filled"), F.col("_total")).alias("pct"))


def state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    c = carriers(spark, base_dir, ["phy_state"])
    return c.groupBy("phy_state").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


DEFAULT_SUMMARY_STATES = ("FL", "CA", "NC", "TX")


def state_summary(spark: SparkSession, base_dir: str,
                  states: Sequence[str] = DEFAULT_SUMMARY_STATES) -> DataFrame:
    """Carriers per requested state with shares (zeros included) and a TOTAL row."""
    counts = state_counts(spark, base_dir).withColumnRenamed("phy_state", "state")
    wanted = spark.createDataFrame([(s, i) for i, s in enumerate(states)], "state string, ord int")
    # The requested list is a parameter a few entries long; the counts have one row per state.
    per = wanted.join(counts, "state", "left").select(
        "state", "ord", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    total = per.select(F.sum("n")).scalar()
    rows = per.select("state", "ord", "n", pct_half_even(F.col("n"), total).alias("pct"))
    total_row = per.agg(F.lit("TOTAL").alias("state"), F.lit(len(states)).alias("ord"),
                        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n")).select(
        "state", "ord", "n", F.when(F.col("n") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("pct"))
    return rows.unionByName(total_row).orderBy("ord").drop("ord")


def carrier_search(spark: SparkSession, base_dir: str, term: str = "TRUCK") -> DataFrame:
    """Carriers whose name contains the term, key starts with it or city starts with it; names as stored."""
    if not term:
        raise ValueError("search term must be non-empty")
    c = oc.latest_raw(oc.active_raw(tables.census_raw(spark, base_dir)), ["legal_name", "phy_city"])
    hit = (F.upper(py_strip("legal_name")).contains(term.upper())
           | F.col("dot_number").startswith(term)
           | F.lower(F.col("phy_city")).startswith(term.lower()))
    matches = c.where(hit).select("dot_number", "legal_name", "phy_city")
    hits = matches.select(F.count(F.lit(1))).scalar()
    return matches.select("*", hits.cast("bigint").alias("hits"))


def class_filter(spark: SparkSession, base_dir: str, value: str = "AUTHORIZED FOR HIRE") -> DataFrame:
    """Carriers whose ';'-separated class list holds ``value`` as a whole item."""
    c = oc.latest_raw(oc.active_raw(tables.census_raw(spark, base_dir)), ["legal_name", "classdef"])
    items = F.split(F.col("classdef"), ";")
    return c.where(F.coalesce(F.exists(items, lambda x: py_strip(x) == value), F.lit(False))).select(
        "dot_number", "legal_name", "classdef")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements of what the jobs above return, over the landed tables
# registered as views under their names; tests compare each job with its own.


_RAW_PREVIEW = ", ".join(RAW_PREVIEW_COLUMNS)
_WATERMARK = "(SELECT last_max_date FROM pull_state)"


def _refreshed_carriers_sql() -> str:
    """Active rows of both pulls; the delta beats the base, then the newest form wins."""
    rows = (f"SELECT 0 AS _src, * FROM ({sql_active_raw('census_delta')}) "
            f"UNION ALL BY NAME SELECT 1 AS _src, * FROM ({sql_active_raw('census_raw')})")
    win = (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dot_number ORDER BY _src, "
           f"{sql_strip('mcs150_date')} DESC NULLS LAST) AS _rn FROM ({rows})) WHERE _rn = 1")
    return f"SELECT {', '.join(sql_typed(c) for c in CARRIER_PREVIEW_COLUMNS)} FROM ({win})"


REFRESHED_CARRIERS_SQL = _refreshed_carriers_sql()

NEW_WATERMARK_SQL = f"""
SELECT coalesce((SELECT max(s) FROM (SELECT {sql_strip('mcs150_date')} AS s FROM census_delta)
                 WHERE s <> ''), {_WATERMARK}) AS last_max_date,
       (SELECT count(*) FROM census_delta) AS total_rows
"""

DELTA_ROW_COUNT_SQL = f"SELECT count(*) AS n FROM census_delta WHERE mcs150_date >= {_WATERMARK}"

ROWS_SINCE_WATERMARK_SQL = (f"SELECT {_RAW_PREVIEW} FROM census_delta "
                            f"WHERE mcs150_date >= {_WATERMARK}")

MERGED_CENSUS_SQL = f"""
SELECT {_RAW_PREVIEW} FROM census_raw
WHERE dot_number NOT IN (SELECT dot_number FROM census_delta)
UNION ALL SELECT {_RAW_PREVIEW} FROM census_delta
"""

ACTIVE_RAW_ROWS_SQL = f"SELECT {_RAW_PREVIEW} FROM ({sql_active_raw()})"

TYPED_ROWS_SQL = f"SELECT {', '.join(sql_typed(c) for c in CARRIER_PREVIEW_COLUMNS)} FROM census_raw"

STANDARD_NAMES_SQL = f"SELECT dot_number, legal_name, {sql_name('legal_name')} AS name FROM census_raw"

_DIGITS = "regexp_replace(phone, '[^0-9]', '', 'g')"
FORMATTED_PHONES_SQL = f"""
SELECT dot_number, phone,
  CASE WHEN phone IS NULL THEN ''
       WHEN length({_DIGITS}) = 10 THEN '(' || {_DIGITS}[1:3] || ') ' || {_DIGITS}[4:6] || '-' || {_DIGITS}[7:10]
       WHEN length({_DIGITS}) = 11 AND {_DIGITS}[1:1] = '1'
         THEN '(' || {_DIGITS}[2:4] || ') ' || {_DIGITS}[5:7] || '-' || {_DIGITS}[8:11]
       ELSE {sql_strip('phone')} END AS phone_fmt
FROM census_raw
"""

_FORM = sql_strip("mcs150_date")
FORMATTED_FORM_DATES_SQL = f"""
SELECT dot_number, mcs150_date,
  CASE WHEN mcs150_date IS NULL THEN ''
       WHEN regexp_full_match({_FORM}, '[0-9]{{8}}')
         THEN {_FORM}[5:6] || '/' || {_FORM}[7:8] || '/' || {_FORM}[1:4]
       ELSE {_FORM} END AS mcs150_fmt
FROM census_raw
"""

_POWER = sql_strip("power_units")
QUANTITY_FORMS_SQL = f"""
SELECT dot_number, power_units, {sql_lenient('power_units')} AS lenient,
  CASE WHEN regexp_full_match({_POWER}, '[+-]?[0-9]+') THEN TRY_CAST({_POWER} AS BIGINT) END AS strict
FROM census_raw
"""

FLEET_UNITS_SQL = f"""
SELECT dot_number, CASE WHEN p IS NOT NULL AND p <> 0 THEN p WHEN t IS NOT NULL THEN t ELSE 0 END AS units
FROM (SELECT dot_number, {sql_lenient('power_units')} AS p, {sql_lenient('truck_units')} AS t FROM census_raw)
"""

MATCH_KEYS_SQL = (f"SELECT dot_number, legal_name, coalesce(trim(regexp_replace(upper(legal_name), "
                  f"'[^A-Z0-9]+', ' ', 'g')), '') AS match_key FROM census_raw")

RECENT_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY phy_state, mcs150_date DESC NULLS LAST, dot_number, legal_name) AS pos,
       dot_number, phy_state, legal_name, mcs150_date
FROM ({sql_active_raw()})
"""

WIDENED_ROWS_SQL = f"""
SELECT dot_number, legal_name, dba_name, phy_state, power_units, mcs150_date, status_code,
       NULL::VARCHAR AS add_date, NULL::VARCHAR AS crgo_genfreight, NULL::VARCHAR AS docket3_status_code
FROM census_raw
UNION ALL SELECT {_RAW_PREVIEW} FROM census_raw
"""


def _fill_rates_sql() -> str:
    quantities = set(QUANTITY_COLUMNS)
    parts = []
    for c in CARRIER_COLUMNS:
        cond = f"{c} IS NOT NULL" if c in quantities else f"coalesce({c} <> '', false)"
        parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond}) AS filled, "
                     f"count(*) AS total FROM c")
    return (f"WITH c AS ({sql_typed_carriers(CARRIER_COLUMNS)}) "
            f"SELECT \"column\", filled, total, CASE WHEN total = 0 THEN 0.0 ELSE "
            f"round_even(CAST(100 * filled AS DECIMAL(38, 10)) / total, 1)::DOUBLE END AS pct "
            f"FROM ({' UNION ALL '.join(parts)})")


FILL_RATES_SQL = _fill_rates_sql()

STATE_COUNTS_SQL = (f"SELECT phy_state, count(*) AS n FROM ({sql_typed_carriers(['dot_number', 'phy_state'])}) "
                    f"GROUP BY phy_state")

STATE_SUMMARY_SQL = f"""
WITH s(state, ord) AS (VALUES ('FL', 0), ('CA', 1), ('NC', 2), ('TX', 3)),
cnt AS ({STATE_COUNTS_SQL}),
per AS (SELECT state, coalesce(n, 0) AS n FROM s LEFT JOIN cnt ON cnt.phy_state = s.state),
tot AS (SELECT sum(n) AS t FROM per)
SELECT state, n, CASE WHEN t = 0 THEN 0.0
                      ELSE round_even(CAST(100 * n AS DECIMAL(38, 10)) / t, 1)::DOUBLE END AS pct
FROM per, tot
UNION ALL SELECT 'TOTAL', t, CASE WHEN t > 0 THEN 100.0 ELSE 0.0 END FROM tot
"""

CARRIER_SEARCH_SQL = f"""
WITH m AS (
  SELECT dot_number, legal_name, phy_city FROM ({sql_latest(sql_active_raw())})
  WHERE contains(upper({sql_strip('legal_name')}), 'TRUCK') OR starts_with(dot_number, 'TRUCK')
     OR starts_with(lower(phy_city), 'truck'))
SELECT *, (SELECT count(*) FROM m) AS hits FROM m
"""

CLASS_FILTER_SQL = f"""
SELECT dot_number, legal_name, classdef
FROM ({sql_latest(sql_active_raw())})
WHERE coalesce(list_contains(list_transform(string_split(classdef, ';'), lambda x: {sql_strip('x')}),
                             'AUTHORIZED FOR HIRE'), false)
"""

INSERT_MISSING_SQL = f"""
WITH base AS ({sql_typed_carriers(['dot_number', 'legal_name', 'phy_state'])}),
named AS (
  SELECT dot_number, arg_max_null(legal_name_searched, (scraped_at, legal_name_searched, state_registry)) AS legal_name,
         arg_max_null(state_registry, (scraped_at, legal_name_searched, state_registry)) AS phy_state
  FROM registry_responses GROUP BY dot_number)
SELECT dot_number, legal_name, phy_state FROM base
UNION ALL SELECT * FROM named WHERE dot_number NOT IN (SELECT dot_number FROM base)
"""


# ---------------------------------------------------------------- paged pull


def census_pull(spark: SparkSession, url: str, columns: Sequence[str] | None = CENSUS_COLUMNS,
                since: str | None = None, page_rows: int = census_api.PAGE_ROWS, metadata_url: str | None = None,
                source: type[DataSource] = census_api.CensusApiDataSource) -> DataFrame:
    """Pull the census from the paged open-data service, all columns as text.

    With ``since`` only rows whose form date is at or after it (as text) are
    pulled; the bound is pushed to the service, which then sends only those rows.
    Without ``columns`` the pull has the columns that the metadata at
    ``metadata_url`` names.
    """
    census_api.register(spark, source)
    reader = spark.read.format(source.name()).option("url", url).option("page_rows", str(page_rows))
    reader = reader.option("metadata_url", metadata_url) if columns is None else reader.option("columns", ",".join(columns))
    df = reader.load()
    return df.where(F.col("mcs150_date") >= since) if since is not None else df
