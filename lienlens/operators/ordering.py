"""Global positions (1-based ``pos``) over a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed to the shared checkpoint folder (so partitions and their order
are fixed, and survive a lost executor), and each row's position is its
partition's offset plus its index inside the partition. The offsets come from
one count per partition: a table as long as the number of partitions, small
by construction, so broadcasting it is safe.

A top-k report (``limit`` given) takes Spark's top-k path instead and numbers
only the ``k`` rows it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lienlens.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column], limit: int | None = None,
                  pos_col: str = "pos") -> DataFrame:
    """Rows of ``df`` in ``order`` with their 1-based position; first ``limit`` rows only.

    ``order`` must be a total order (end it with a unique key) so positions are
    reproducible.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(int(limit))
        # At most ``limit`` rows: numbering them in one task is bounded work.
        return top.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_pid", "inner").select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint").alias(pos_col))
    return numbered
