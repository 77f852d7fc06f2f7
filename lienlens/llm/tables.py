"""Readers of the text tables, and the small steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.session import ensure_checkpoint_dir

FOLDS = 5
MOST_BROADCAST_IDS = 1_000_000


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: str = "doc_id"):
    """Fold 0-4 of a document, from the checksum of its id; rows of one fold are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def written(frame: DataFrame) -> DataFrame:
    """The rows as a table in the shared checkpoint folder, so that a lost executor costs no rerun."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def with_ids(documents: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose doc_id is in `ids` (left_semi) or is not (left_anti).

    Up to a million ids are sent to the documents, so that the texts stay where they are; more are
    joined by a shuffle.
    """
    ids = written(ids.select("doc_id"))
    if ids.count() <= MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, "doc_id", how).select(documents.columns)


def spans_text(spans: str):
    """`kind:start:end` of every span of an array column, comma-joined in its order."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, left_out: int = 0) -> DataFrame:
    """text and label (0 or 1) of at most `rows` labelled documents, never from fold `left_out`.

    The sample is the same for the same ids whatever their order. Its bound makes it safe to
    broadcast, so the documents are read once and not shuffled.
    """
    sample = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
              .where((fold("labelled_id") != left_out) & F.col("label").isin(0, 1)).distinct()
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(rows))
    return documents.select("doc_id", "text").join(
        F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
