"""Census delta files applied to the carriers table as a restartable stream.

The store holds the carriers built from the full pull plus an append-only log
of upserts: each micro-batch keeps the active, named rows of
the covered states, types them into the 145 carrier columns, keeps each
carrier's newest row of the batch and writes those rows under its batch id.
The current table merges on read: per carrier the newest upsert (greatest
stripped form date, a later batch winning a tie) replaces the stored row in
full, NULLs included. A batch costs work in proportion to its own rows, never
to the table. Every so many batches the log is folded into a new version of
the table (:func:`fold_updates`), which remembers the batch it reaches, so a
read merges only the batches after it. Old form dates are still updates:
nothing is dropped as late.

The census watermark advances after every committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.functions.text import py_strip
from lienlens.operators.census import (
    COVERED_STATES, KEY, active_raw, carriers_from_census, typed_column, upsert_by_key,
)
from lienlens.schema import CARRIER_COLUMNS, CENSUS_SCHEMA, QUANTITY_COLUMNS
from lienlens.streaming.commits import commit, committed_ids, is_committed, read_committed

UPDATES = "updates"
WATERMARKS = "pull_state"
BASE = "base"
FOLD_EVERY = 50  # batches
BEFORE_ALL = -1  # batch that the table of the full pull reaches


def init_store(base_raw: DataFrame, store_dir: str,
               states: Iterable[str] = COVERED_STATES) -> None:
    """Write the carriers built from the full pull as the store's starting table."""
    carriers = carriers_from_census(base_raw, states).select(
        *CARRIER_COLUMNS, F.lit(None).cast("string").alias("_ord"), F.lit(None).cast("long").alias("_batch"))
    _write_table(carriers, store_dir, BEFORE_ALL)


def _write_table(carriers: DataFrame, store_dir: str, batch_id: int) -> None:
    """Write a version of the table that holds every batch up to ``batch_id``; readers see it once committed."""
    root = os.path.join(store_dir, BASE)
    carriers.write.mode("overwrite").parquet(os.path.join(root, f"through={batch_id}"))
    commit(carriers.sparkSession, root, batch_id)


def batch_upserts(batch: DataFrame, batch_id: int,
                  states: Iterable[str] = COVERED_STATES) -> DataFrame:
    """The batch's newest typed row per carrier, with its order key and batch id."""
    rest = [c for c in CARRIER_COLUMNS if c != KEY]
    win = F.max(F.struct(py_strip("mcs150_date").alias("_ord"), *rest)).alias("_w")
    return active_raw(batch, states).groupBy(typed_column(KEY)).agg(win).select(
        KEY, F.col("_w._ord").alias("_ord"), F.lit(batch_id).cast("long").alias("_batch"),
        *[typed_column(c, F.col(f"_w.{c}")) for c in rest])


def batch_watermark(batch: DataFrame) -> DataFrame:
    """One row: the batch's greatest non-blank stripped form date and its row count."""
    d = py_strip("mcs150_date")
    return batch.agg(F.max(F.when(d != "", d)).alias("max_date"),
                     F.count(F.lit(1)).cast("long").alias("rows"))


def start_census_stream(spark: SparkSession, source_dir: str, store_dir: str,
                        states: Iterable[str] = COVERED_STATES, max_files_per_trigger: int = 1,
                        available_now: bool = True, fold_every: int = FOLD_EVERY):
    """Start applying census delta files from ``source_dir`` to the store."""
    states = tuple(states)
    delta = (spark.readStream.schema(CENSUS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source_dir))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, store_dir, batch_id):
            return
        part = f"batch={batch_id}"
        batch_upserts(batch, batch_id, states).write.mode("overwrite").parquet(
            os.path.join(store_dir, UPDATES, part))
        batch_watermark(batch).write.mode("overwrite").parquet(
            os.path.join(store_dir, WATERMARKS, part))
        commit(spark, store_dir, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_updates(spark, store_dir)

    writer = (delta.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", os.path.join(store_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 minutes")
    return writer.start()


def _upserts_schema() -> str:
    quantities = set(QUANTITY_COLUMNS)
    fields = ", ".join(f"`{c}` {'bigint' if c in quantities else 'string'}" for c in CARRIER_COLUMNS)
    return f"{fields}, _ord string, _batch long"


def _table_reach(spark: SparkSession, store_dir: str) -> int:
    """The last batch that the newest version of the table holds."""
    return committed_ids(spark, os.path.join(store_dir, BASE)).agg(F.max("batch")).first()[0]


def _merged(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current carriers with the order key and batch of the upsert they come from (NULL for the full pull)."""
    through = _table_reach(spark, store_dir)
    table = spark.read.schema(_upserts_schema()).parquet(os.path.join(store_dir, BASE, f"through={through}"))
    updates = read_committed(spark, store_dir, UPDATES, _upserts_schema()).where(F.col("batch") > through).drop("batch")
    # An upsert folded into the table still wins over a later one with an older form date.
    folded = table.where("_batch IS NOT NULL").join(updates.select(KEY), KEY, "left_semi")
    rest = [c for c in CARRIER_COLUMNS if c != KEY]
    win = F.max(F.struct("_ord", "_batch", *rest)).alias("_w")
    newest = updates.unionByName(folded).groupBy(KEY).agg(win).select(KEY, "_w.*")
    return upsert_by_key(table, newest.select(table.columns))


def current_carriers(spark: SparkSession, store_dir: str) -> DataFrame:
    """The carriers table as of the last committed batch (merge on read)."""
    return _merged(spark, store_dir).select(*CARRIER_COLUMNS)


def current_watermark(spark: SparkSession, store_dir: str, stored_state: DataFrame) -> DataFrame:
    """The watermark after the committed batches: their greatest form date, else the stored one."""
    marks = read_committed(spark, store_dir, WATERMARKS, "max_date string, rows long")
    old = stored_state.select(F.max("last_max_date")).scalar()
    return marks.agg(F.coalesce(F.max("max_date"), old).alias("last_max_date"),
                     F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"))


def fold_updates(spark: SparkSession, store_dir: str) -> None:
    """Write the table with all committed batches in it; later reads start from there."""
    last = committed_ids(spark, store_dir).agg(F.max("batch")).first()[0]
    if last is not None and last > _table_reach(spark, store_dir):
        _write_table(_merged(spark, store_dir), store_dir, last)


def run_census_stream(spark: SparkSession, base_raw: DataFrame, source_dir: str,
                      store_dir: str, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Build the store from the full pull, apply every delta file available now."""
    init_store(base_raw, store_dir)
    start_census_stream(spark, source_dir, store_dir, fold_every=fold_every).awaitTermination()
    return current_carriers(spark, store_dir)
