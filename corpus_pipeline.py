"""From raw documents to a training mix: score, deduplicate, decontaminate, redact, mix.

Every stage takes the documents that the one before it left and returns them with the same columns;
the last one adds the epochs of the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.decontamination import benchmark_overlap
from lienlens.llm.mixing import mix_documents, with_domain
from lienlens.llm.quality_classifier import GOOD_FROM, fit_quality, quality_score
from lienlens.llm.secret_scan import fit_formats, without_secrets
from lienlens.llm.similarity_join import similar_documents
from lienlens.llm.tables import read, with_ids
from lienlens.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    trees = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(trees, F.col("text")) >= GOOD_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return with_ids(docs, copies, "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that repeat a passage of a benchmark item."""
    hit = benchmark_overlap(docs, read(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return with_ids(docs, hit, "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    clean = docs.withColumn("text", without_secrets(fit_formats(docs), F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and thins out documents until domains, languages and sources have their target weights."""
    return mix_documents(with_domain(docs))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written to shared storage before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
