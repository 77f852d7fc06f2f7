"""Week-to-week priority changes of the published master.

Snapshots hold one priority per carrier and week. A change compares a
carrier's snapshot with its own previous one (carriers join in later weeks, so
"previous" is per carrier, not the previous calendar week). Each carrier has
one row per week, so the per-carrier window is a handful of rows whatever the
table size; copies of a (carrier, week) row are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "dot_number"

# Priorities worth a call: an outbox row is raised when a carrier newly gets one.
CALLABLE = ("P1", "P2a", "P2b", "P2c")

# Transition labels.
NEW, CALL_NOW, FREED, LOST, OTHER = "new", "call_now", "freed", "lost", "other"


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (carrier, week): copies of a row count once."""
    return snapshots.select(KEY, "snapshot_date", "priority").dropDuplicates([KEY, "snapshot_date"])


def with_previous(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the carrier's previous priority (NULL for its first week)."""
    w = Window.partitionBy(KEY).orderBy("snapshot_date")
    return distinct_snapshots(snapshots).withColumn("prev", F.lag("priority").over(w))


def transition_label(prev: Column, cur: Column) -> Column:
    """Label of a change from ``prev`` to ``cur``."""
    return (F.when((prev == "Sin datos") & (cur == "P1"), F.lit(NEW))
            .when(prev.isin("P3", "P4") & cur.isin("P2b", "P2c"), F.lit(CALL_NOW))
            .when(cur == "P2a", F.lit(FREED))
            .when((prev == "P1") & (cur == "P4"), F.lit(LOST))
            .otherwise(F.lit(OTHER)))


def transition_counts(snapshots: DataFrame) -> DataFrame:
    """Changes per week and label."""
    s = with_previous(snapshots)
    changes = s.where(F.col("prev").isNotNull() & (F.col("prev") != F.col("priority")))
    return (changes.groupBy("snapshot_date", transition_label(F.col("prev"), F.col("priority"))
                            .alias("label"))
            .agg(F.count(F.lit(1)).alias("n")))


def outbox_events(snapshots: DataFrame) -> DataFrame:
    """Snapshots where a carrier's priority first appears or changes into a callable one."""
    s = with_previous(snapshots)
    changed = F.col("prev").isNull() | (F.col("prev") != F.col("priority"))
    return s.where(changed & F.col("priority").isin(*CALLABLE)).select(KEY, "priority", "snapshot_date")


def outbox_from_events(events: DataFrame) -> DataFrame:
    """The outbox: per carrier its latest event, with the sent time cleared."""
    latest = events.groupBy(KEY).agg(F.max(F.struct("snapshot_date", "priority")).alias("e"))
    return latest.select(KEY, F.col("e.priority").alias("priority"),
                         F.col("e.snapshot_date").alias("since"),
                         F.lit(None).cast("timestamp").alias("enviado_at"))


def lead_windows(snapshots: DataFrame) -> DataFrame:
    """Unbroken runs of one callable priority per carrier, with what ended them.

    A run starts where the priority differs from the carrier's snapshot before, so a missing week does
    not break it and a priority that returns starts a new one. An open run has no next priority.
    """
    weeks = Window.partitionBy(KEY).orderBy("snapshot_date")
    rows = distinct_snapshots(snapshots).select(
        "*", F.lag("priority").over(weeks).alias("prev"), F.lag("snapshot_date").over(weeks).alias("prev_date"),
        F.max("snapshot_date").over(Window.partitionBy(KEY)).alias("last_date"))
    starts = rows.where(F.col("prev").isNull() | (F.col("prev") != F.col("priority"))).select(
        KEY, F.col("snapshot_date").alias("since"), F.coalesce(F.lead("prev_date").over(weeks), "last_date").alias("last_seen"),
        "priority", F.lead("priority").over(weeks).alias("next_priority"), F.lead("snapshot_date").over(weeks).alias("next_date"))
    lost = (F.col("priority") == "P1") & F.coalesce(F.col("next_priority") == "P4", F.lit(False))
    return starts.where(F.col("priority").isin(*CALLABLE)).select(
        KEY, "since", "last_seen", "priority", "next_priority",
        F.date_diff(F.coalesce("next_date", "last_seen"), "since").alias("days_open"), lost.alias("lost"))
