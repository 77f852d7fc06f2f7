"""Lead outbox as a stream over weekly priority snapshots.

Each micro-batch works out the latest callable change of the carriers it names,
by the same rules as the batch job. One stored row per carrier holds that change
and the carrier's last snapshot, so newer weeks need nothing else. A week that
arrives late takes its place among all weeks of its carriers, so the outbox does
not depend on the order of arrival. Applying a batch again changes nothing, so a
stream that stopped between the rows of a batch and its number can repeat it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.operators.changes import KEY, distinct_snapshots, outbox_events, outbox_from_events
from lienlens.session import write_once
from lienlens.sources import buckets as store
from lienlens.streaming.commits import commit, is_committed, read_committed

SNAPSHOT_SCHEMA = "dot_number string, snapshot_date date, priority string"
ROW_SCHEMA = "dot_number string, priority string, since date, last_date date, last_priority string"
WEEKS, ROWS = "weeks", "rows"
OUTBOX_BUCKETS = 4  # a few short columns for each carrier


def changed_rows(spark: SparkSession, out_dir: str, held: DataFrame, batch: DataFrame) -> DataFrame:
    """New rows (dot_number, priority, since, last_date, last_priority) of the carriers of a batch of snapshots.

    `held` are the stored rows. The row of a carrier holds its last snapshot, which is all that
    newer weeks are compared with. Only carriers with a week that is not newer are worked out again from all
    their weeks.
    """
    had = held.join(batch.select(KEY), KEY, "left_semi")
    first = batch.groupBy(KEY).agg(F.min("snapshot_date").alias("first_date"))
    late = write_once(first.join(had, KEY).where("first_date <= last_date").select(KEY), "late_carriers")
    last = had.join(late, KEY, "left_anti").select(
        KEY, F.col("last_date").alias("snapshot_date"), F.col("last_priority").alias("priority"))
    weeks = batch.unionByName(last)
    if not late.isEmpty():
        seen = read_committed(spark, out_dir, WEEKS, SNAPSHOT_SCHEMA).drop("batch")
        weeks = weeks.unionByName(seen.join(late, KEY, "left_semi"))
    known = had.join(late, KEY, "left_anti").select(KEY, F.col("priority").alias("had_priority"), F.col("since").alias("had_since"))
    # The last snapshot before the batch stands first among its carrier's weeks, but is not a change.
    events = outbox_events(weeks).join(last.select(KEY, "snapshot_date"), [KEY, "snapshot_date"], "left_anti")
    latest = outbox_from_events(events).select(KEY, "priority", "since")
    ends = distinct_snapshots(weeks).groupBy(KEY).agg(F.max(F.struct("snapshot_date", "priority")).alias("end"))
    return ends.join(latest, KEY, "left").join(known, KEY, "left").select(
        KEY, F.coalesce("priority", "had_priority").alias("priority"), F.coalesce("since", "had_since").alias("since"),
        F.col("end.snapshot_date").alias("last_date"), F.col("end.priority").alias("last_priority"))


def start_outbox_stream(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int = 1, available_now: bool = True, buckets: int = OUTBOX_BUCKETS):
    """Start the stream from snapshot files in ``source_dir``; weeks and rows go to ``out_dir``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    snaps = (spark.readStream.schema(SNAPSHOT_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source_dir))
    rows_dir = os.path.join(out_dir, ROWS)
    if not store.store_exists(spark, rows_dir):
        store.create_store(spark, rows_dir, {ROWS: spark.createDataFrame([], ROW_SCHEMA)}, KEY, buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if is_committed(spark, out_dir, batch_id):
            return
        batch = write_once(batch, "snapshots")
        numbers = store.touched_buckets(spark, rows_dir, batch.select(KEY))
        held = store.read_table(spark, rows_dir, ROWS, numbers)
        rest = held.join(batch.select(KEY), KEY, "left_anti")
        rows = rest.unionByName(changed_rows(spark, out_dir, held, batch))
        store.replace_buckets(spark, rows_dir, {ROWS: rows}, KEY, numbers)
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, WEEKS, f"batch={batch_id}"))
        commit(spark, out_dir, batch_id)

    writer = (snaps.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current outbox: one row per carrier that ever had a callable change, sent time cleared."""
    return store.read_table(spark, os.path.join(out_dir, ROWS), ROWS).where("since IS NOT NULL").select(
        KEY, "priority", "since", F.lit(None).cast("timestamp").alias("enviado_at"))


def run_lead_outbox(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Process every snapshot file available now and return the outbox."""
    query = start_outbox_stream(spark, source_dir, out_dir)
    query.awaitTermination()
    return read_outbox(spark, out_dir)
