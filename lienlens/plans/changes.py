"""Priority-change jobs over the weekly published snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lienlens.operators import changes as oc
from lienlens.sources import tables

# Changes per week and label, stated in SQL over the snapshots table.
PRIORITY_TRANSITIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (dot_number, snapshot_date) dot_number, snapshot_date, priority
           FROM priority_snapshots),
p AS (SELECT *, lag(priority) OVER (PARTITION BY dot_number ORDER BY snapshot_date) AS prev FROM s)
SELECT snapshot_date,
       CASE WHEN prev = 'Sin datos' AND priority = 'P1' THEN 'new'
            WHEN prev IN ('P3', 'P4') AND priority IN ('P2b', 'P2c') THEN 'call_now'
            WHEN priority = 'P2a' THEN 'freed'
            WHEN prev = 'P1' AND priority = 'P4' THEN 'lost'
            ELSE 'other' END AS label,
       count(*) AS n
FROM p WHERE prev IS NOT NULL AND prev <> priority GROUP BY ALL
"""

# The outbox a full pass over the snapshots ends with, stated in SQL.
LEAD_OUTBOX_SQL = """
WITH s AS (SELECT DISTINCT ON (dot_number, snapshot_date) dot_number, snapshot_date, priority
           FROM priority_snapshots),
p AS (SELECT *, lag(priority) OVER (PARTITION BY dot_number ORDER BY snapshot_date) AS prev FROM s),
e AS (SELECT * FROM p WHERE (prev IS NULL OR prev <> priority)
      AND priority IN ('P1', 'P2a', 'P2b', 'P2c'))
SELECT dot_number, arg_max(priority, snapshot_date) AS priority, max(snapshot_date) AS since,
       CAST(NULL AS TIMESTAMP) AS enviado_at
FROM e GROUP BY dot_number
"""

# Runs of equal priority, numbered by the changes before them.
LEAD_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT ON (dot_number, snapshot_date) dot_number, snapshot_date, priority FROM priority_snapshots),
p AS (SELECT *, lag(priority) OVER w IS DISTINCT FROM priority AS new, lead(priority) OVER w AS next_priority,
             lead(snapshot_date) OVER w AS next_date FROM s WINDOW w AS (PARTITION BY dot_number ORDER BY snapshot_date)),
r AS (SELECT *, sum(new::INT) OVER (PARTITION BY dot_number ORDER BY snapshot_date) AS run FROM p)
SELECT dot_number, min(snapshot_date) AS since, max(snapshot_date) AS last_seen, any_value(priority) AS priority,
       arg_max_null(next_priority, snapshot_date) AS next_priority,
       CAST(date_diff('day', min(snapshot_date), coalesce(arg_max_null(next_date, snapshot_date), max(snapshot_date))) AS INTEGER)
         AS days_open,
       coalesce(any_value(priority) = 'P1' AND arg_max_null(next_priority, snapshot_date) = 'P4', false) AS lost
FROM r WHERE priority IN ('P1', 'P2a', 'P2b', 'P2c') GROUP BY dot_number, run
"""


def priority_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-to-week priority changes, labelled and counted per week."""
    return oc.transition_counts(tables.priority_snapshots(spark, base_dir))


def lead_outbox_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outbox computed in one batch pass (what the stream converges to)."""
    snaps = tables.priority_snapshots(spark, base_dir)
    return oc.outbox_from_events(oc.outbox_events(snaps))


def lead_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each callable lead stayed open, and what ended it."""
    return oc.lead_windows(tables.priority_snapshots(spark, base_dir))
