"""Held-out accuracy on made-up labels, and odd rows."""

import pytest
from pyspark.sql import functions as F

from lienlens.llm.quality_classifier import fit_quality, quality_score
from lienlens.llm.tables import fold
from lienlens.llm.toxicity import fit_toxicity, toxicity_score
from rules import documents, prose

CASES = {
    # Junk is made-up text with symbols; rude text has one made-up insult.
    "quality": (fit_quality, quality_score, lambda k: " ".join(f"{w}###" for w in prose(k, 60).split())),
    "toxic": (fit_toxicity, toxicity_score, lambda k: f"{prose(k, 40)} you Wretchgoblin, {prose(k + 1, 40)}"),
}


@pytest.mark.parametrize("label", CASES)
def test_held_out_accuracy(spark, label):
    fit, score, special = CASES[label]
    docs = documents(spark, [special(k) if k % 3 == 0 else prose(k, 80) for k in range(600)])
    truth = (F.col("doc_id") % 3 == 0) == F.lit(label == "toxic")
    labels = docs.select("doc_id", truth.cast("int").alias(label))
    model = fit(docs, labels)
    rows = docs.where(fold() == 0).select(score(model, F.col("text")).alias("score"), truth.alias("truth")).collect()
    assert len(rows) > 80 and sum((r["score"] >= 0.5) == r["truth"] for r in rows) >= 0.98 * len(rows)


@pytest.mark.parametrize("label", CASES)
def test_odd_texts_and_missing_labels(spark, label):
    fit, score, _ = CASES[label]
    docs = documents(spark, [None, "", "\n", "a", prose(1, 50_000), (0, "again")])
    none = spark.createDataFrame([(1, None), (None, 1)], f"doc_id long, {label} int")
    for labels in (none, none.limit(0), docs.select("doc_id", F.lit(1).alias(label))):
        scores = [r[0] for r in docs.select(score(fit(docs, labels), F.col("text"))).collect()]
        assert len(scores) == 6 and all(0 <= x <= 1 for x in scores) and len(set(scores)) == 1
    assert docs.limit(0).select(score(fit(docs.limit(0), none), F.col("text"))).collect() == []
