"""Census transforms: active-carrier selection, typing, de-duplication, merges
and the census high-water mark.

Every function takes and returns DataFrames; nothing is collected. Per-carrier
winners are chosen with one grouped ``max`` over a struct, which Spark
pre-aggregates on the map side, so a carrier repeated millions of times costs
one row per task in the shuffle rather than one hot task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lienlens.functions.numbers import lenient_long
from lienlens.functions.text import py_strip, standardize_name, strip_or_null_empty
from lienlens.schema import CARRIER_COLUMNS, QUANTITY_COLUMNS

COVERED_STATES: tuple[str, ...] = ("FL", "CA", "NC")
KEY = "dot_number"
_QUANTITIES = frozenset(QUANTITY_COLUMNS)


def active_raw(raw: DataFrame, states: Iterable[str] = COVERED_STATES) -> DataFrame:
    """Raw rows of active carriers in ``states`` with a usable name.

    Tests use the raw values: ``' fl'`` is not FL and ``' A'`` is not active.
    """
    return raw.where(
        F.col("phy_state").isin(*list(states))
        & (F.col("status_code") == "A")
        & F.col("legal_name").isNotNull()
        & (py_strip("legal_name") != "")
    )


def typed_column(name: str, source: Column | None = None) -> Column:
    """Typing rule of one carrier column, aliased to its name."""
    c = F.col(name) if source is None else source
    if name in _QUANTITIES:
        return lenient_long(c).alias(name)
    if name == "legal_name":
        return standardize_name(c).alias(name)
    return strip_or_null_empty(c).alias(name)


def type_carriers(raw: DataFrame, columns: Iterable[str] = CARRIER_COLUMNS) -> DataFrame:
    """Raw census text to the typed carriers schema (145 columns by default)."""
    return raw.select(*[typed_column(c) for c in columns])


def latest_typed(raw_rows: DataFrame, columns: Iterable[str] | None = None, source: str | None = None) -> DataFrame:
    """Keep one raw row per carrier, the greatest stripped ``mcs150_date`` text, and type it.

    ``columns`` limits the typed output (``dot_number`` is always kept), so a
    job that needs a few columns reads only those from the files. ``source``
    names a column that comes before the date: its greatest value wins.
    """
    rest = [c for c in _with_key(columns) if c != KEY]
    # Ties are broken by the whole row, so the choice is stable across runs and task retries.
    order = [F.col(source).alias("_source")] if source else []
    newest = F.max(F.struct(*order, py_strip("mcs150_date").alias("_ord"), *rest))
    return raw_rows.groupBy(typed_column(KEY)).agg(newest.alias("_w")).select(
        KEY, *[typed_column(c, F.col(f"_w.{c}")) for c in rest])


def _with_key(columns: Iterable[str] | None) -> list[str]:
    if columns is None:
        return list(CARRIER_COLUMNS)
    cols = list(columns)
    return cols if KEY in cols else [KEY, *cols]


def _latest_from(typed_with_order: DataFrame) -> DataFrame:
    """One row per carrier: greatest ``_ord``, ties broken by the whole row so the
    choice is stable across runs and task retries."""
    rest = [c for c in typed_with_order.columns if c not in ("_ord", KEY)]
    winner = F.max(F.struct(F.col("_ord"), *[F.col(c) for c in rest])).alias("_w")
    return (typed_with_order.groupBy(KEY).agg(winner)
            .select(KEY, *[F.col(f"_w.{c}").alias(c) for c in rest]))


def latest_raw(raw_rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One raw (untyped) row per carrier: the greatest stripped ``mcs150_date`` text."""
    wanted = [c for c in _with_key(columns) if c in raw_rows.columns] if columns is not None else [
        c for c in raw_rows.columns]
    if KEY not in wanted:
        wanted = [KEY, *wanted]
    rows = raw_rows.select(py_strip("mcs150_date").alias("_ord"), *wanted)
    return _latest_from(rows)


def carriers_from_census(raw: DataFrame, states: Iterable[str] = COVERED_STATES,
                         columns: Iterable[str] | None = None) -> DataFrame:
    """Typed carriers table from one census pull: active, named, one row per carrier."""
    return latest_typed(active_raw(raw, states), columns)


def upsert_by_key(base: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Insert new keys and overwrite every column of existing ones, NULLs included.

    ``incoming`` must already hold one row per key.
    """
    kept = base.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming.select(*base.columns))


def refresh_carriers(base_raw: DataFrame, delta_raw: DataFrame,
                     states: Iterable[str] = COVERED_STATES,
                     columns: Iterable[str] | None = None) -> DataFrame:
    """Carriers after applying an incremental pull to a full pull.

    A qualifying delta row beats any base row of the same carrier; within one
    source the newest form date wins. A carrier deactivated in the delta keeps
    its base row, because inactive rows never qualify. Both pulls go through one
    shuffle, and only the winning rows are typed.
    """
    base = active_raw(base_raw, states).withColumn("_pull", F.lit(0))
    delta = active_raw(delta_raw, states).withColumn("_pull", F.lit(1))
    return latest_typed(base.unionByName(delta), columns, source="_pull")


def merge_delta_raw(base_raw: DataFrame, delta_raw: DataFrame, key: str = KEY) -> DataFrame:
    """Full census file after an incremental pull: delta keys replace base rows and
    the whole delta is appended (repeats inside it survive)."""
    kept = base_raw.join(delta_raw.select(key), on=key, how="left_anti")
    return kept.unionByName(delta_raw)


def watermark_value(state: DataFrame) -> Column:
    """The stored watermark as a scalar subquery (evaluated once, not joined)."""
    return state.select(F.max("last_max_date")).scalar()


def since_watermark(delta_raw: DataFrame, state: DataFrame) -> DataFrame:
    """Rows whose raw form date is at or after the stored watermark (text comparison).

    Without a stored watermark every row is returned.
    """
    wm = watermark_value(state)
    return delta_raw.where(F.coalesce(F.col("mcs150_date") >= wm, wm.isNull()))


def new_watermark(delta_raw: DataFrame, state: DataFrame, cap: str | None = None) -> DataFrame:
    """One row: the greatest non-blank stripped form date of the pull (old value when none)
    and the number of rows pulled.

    ``cap`` ignores dates beyond it, so one junk future date cannot stall later pulls.
    """
    d = py_strip("mcs150_date")
    usable = d != ""
    if cap is not None:
        usable = usable & (d <= F.lit(cap))
    pulled = delta_raw.agg(
        F.max(F.when(usable, d)).alias("pulled_max"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    old = watermark_value(state)
    return pulled.select(F.coalesce("pulled_max", old).alias("last_max_date"),
                         F.col("total_rows").cast("bigint"))
