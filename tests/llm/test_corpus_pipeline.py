"""The stages in a row, on a small table and on an empty one."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rules import documents, prose


@pytest.mark.parametrize("rows", [40, 0])
def test_stages_keep_columns_and_clean_documents(spark, scratch_dir, rows):
    leak = prose(900, 30)
    texts = [prose(k, 80) for k in range(rows)] + [prose(0, 80), f"{prose(700, 40)} {leak}"] * bool(rows)
    docs = documents(spark, texts)
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch_dir).columns == docs.columns, name
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in mixed.collect()} <= set(range(rows))
    assert set(docs.columns) < set(mixed.columns)
