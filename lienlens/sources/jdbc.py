"""Bulk load of the master and the stored filings into an external SQL database.

JDBC binds NULL and '' as different values, so no column is filled or
blanked on the way: a text column keeps NULL apart from empty text exactly as
the DataFrame holds it. Each task opens its own connection and sends batched
inserts; ``num_partitions`` caps the number of concurrent connections so a
large cluster does not overwhelm the database.

For a live table, load into a staging table first and swap it in with one
statement in the database (readers never see a half-loaded table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BATCH_ROWS = 10_000
DEFAULT_CONNECTIONS = 16


def bulk_load(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
              batch_rows: int = DEFAULT_BATCH_ROWS, num_partitions: int = DEFAULT_CONNECTIONS,
              mode: str = "append") -> None:
    """Insert ``df`` into ``table`` in batches over at most ``num_partitions`` connections."""
    (df.write.mode(mode)
     .option("batchsize", str(batch_rows))
     .option("numPartitions", str(num_partitions))
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table, properties=properties or {}))


def null_and_empty_manifest(df: DataFrame, table: str) -> DataFrame:
    """Per text column: rows, NULL values and empty values, in one pass over ``df``.

    The same counts taken in the database after a load show whether NULL and
    '' survived apart.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows")]
    for c in text:
        aggs.append(F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) == "").cast("bigint").alias(f"{c}__empty"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__null").alias("nulls"),
                      F.col(f"{c}__empty").alias("empties")) for c in text]
    return wide.select(F.lit(table).alias("table"), F.col("_rows").alias("rows"),
                       F.inline(F.array(*pairs)))


def load_master_and_filings(spark: SparkSession, master_rows: DataFrame, filings: DataFrame,
                            url: str | None, properties: dict[str, str] | None = None,
                            master_table: str = "maestro", filings_table: str = "ucc_filings",
                            batch_rows: int = DEFAULT_BATCH_ROWS,
                            num_partitions: int = DEFAULT_CONNECTIONS) -> DataFrame:
    """Load both tables when ``url`` is given; return the NULL and empty-text manifest of both.

    Without ``url`` nothing is written (a dry run) and only the manifest is returned.
    """
    if url:
        bulk_load(master_rows, url, master_table, properties, batch_rows, num_partitions)
        bulk_load(filings, url, filings_table, properties, batch_rows, num_partitions)
    return null_and_empty_manifest(master_rows, master_table).unionByName(
        null_and_empty_manifest(filings, filings_table))
