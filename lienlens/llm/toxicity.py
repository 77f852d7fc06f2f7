"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Every sequence of four, six or eight bytes falls into one of about a million hash slots. Over a
bounded sample of labelled documents Spark counts in how many toxic and other documents each slot
occurs. The slots that tell the two apart best become features with their log-count ratio as scale,
and a logistic regression on these scaled features learns the weights. A feature counts by the square root
of its density in the text, so long texts are not toxic for their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import fold, labelled_sample, read
from lienlens.llm.text_arrays import Chunk, byte_sums, chunks, lower_case, range_hashes

TRAINING_ROWS = 20_000
TOXIC_FROM = 0.5
SIZES = (4, 6, 8)
SLOT_BITS = 20
FEATURES = 4096
SMOOTHING = 1.0
DENSITY_BYTES = 1000  # a text of this length or less counts a feature fully
PENALTY = 1e-3
STEPS = 300


@dataclass
class LinearModel:
    """Weight of each feature, and the feature of each hash slot (-1: none)."""

    intercept: float
    weights: np.ndarray
    slots: np.ndarray

    def scores(self, text: pa.Array) -> np.ndarray:
        rows = [_present(chunk, self.slots) for chunk in chunks(text)]
        total = [np.bincount(owners, self.weights[features] * values, count) for owners, features, values, count in rows]
        return 1 / (1 + np.exp(-self.intercept - (np.concatenate(total) if total else np.zeros(0))))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its toxicity score; documents of fold 0 are never learned from."""
    documents = read(spark, base_dir, "documents")
    score = toxicity_score(fit_toxicity(documents, read(spark, base_dir, "labels")), F.col("text"))
    scored = documents.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def toxicity_score(model: LinearModel, text: Column) -> Column:
    """Toxicity from 0 to 1 of a text column; null counts as an empty text."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text))

    return score(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LinearModel:
    """A model for documents (doc_id, text) labelled by labels (doc_id, toxic).

    Learns from at most `rows` labelled documents outside fold 0. Without any label, or with labels
    of one kind only, every document gets the same score.
    """
    sample = labelled_sample(documents, labels, "toxic", rows)
    kinds = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = kinds.get(1, 0), kinds.get(0, 0)
    model = LinearModel(float(np.log((toxic + 0.5) / (other + 0.5))), np.zeros(0), np.full(1 << SLOT_BITS, -1, np.int32))
    if not toxic or not other:
        return model
    counts = (sample.mapInArrow(_count_slots, "slot int, toxic long, other long")
              .groupBy("slot").agg(F.sum("toxic").alias("p"), F.sum("other").alias("q")))
    ratio = F.log(((F.col("p") + SMOOTHING) / (toxic + 2 * SMOOTHING)) / ((F.col("q") + SMOOTHING) / (other + 2 * SMOOTHING)))
    expected = (F.col("p") + F.col("q")) * toxic / (toxic + other)
    best = (counts.select("slot", ratio.alias("ratio"), (F.pow(F.col("p") - expected, 2) / expected).alias("gain"))
            .orderBy(F.desc("gain"), "slot").limit(FEATURES).toArrow())
    ratios = best.column("ratio").to_numpy()
    model.slots[best.column("slot").to_numpy()] = np.arange(len(best), dtype=np.int32)
    slots = model.slots

    @F.arrow_udf("struct<features:array<int>,values:array<double>>")
    def present(text: pa.Array) -> pa.Array:
        parts = [_present(chunk, slots) for chunk in chunks(text)]
        sizes = [np.bincount(owners, minlength=count) for owners, _, _, count in parts]
        offsets = pa.array(np.append(0, np.cumsum(np.concatenate(sizes))) if parts else [0], pa.int32())
        columns = [np.concatenate([part[k] for part in parts]) if parts else np.zeros(0) for k in (1, 2)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(column, kind)) for column, kind in
                                           zip(columns, (pa.int32(), pa.float64()))], ["features", "values"])

    seen = sample.select("label", present("text").alias("x")).select("label", "x.*").toArrow()
    features, values = (seen.column(name).combine_chunks() for name in ("features", "values"))
    owners = np.repeat(np.arange(len(features)), np.diff(features.offsets.to_numpy()))
    features = features.flatten().to_numpy()
    model.intercept, weights = _regress(owners, features, ratios[features] * values.flatten().to_numpy(), len(ratios),
                                        seen.column("label").to_numpy().astype(float), model.intercept)
    model.weights = weights * ratios
    return model


def _slots_of(chunk: Chunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first byte, slot) of every n-gram inside one document, one size at a time."""
    data = lower_case(chunk.data)
    sums, starts = byte_sums(data), np.arange(len(data))
    left = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets)) - starts
    for size in SIZES:
        first = starts[:max(len(data) - size + 1, 0)]
        slots = (range_hashes(sums, first, first + size) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
        inside = left[:len(first)] >= size
        yield first[inside], slots[inside]


def _present(chunk: Chunk, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(document, feature, value) for every feature that a document has, and the number of documents."""
    pairs = []
    for first, slot in _slots_of(chunk):
        feature = slots[slot]
        at = np.flatnonzero(feature >= 0)
        owner = np.searchsorted(chunk.offsets, first[at], "right") - 1
        pairs.append(owner * FEATURES + feature[at])
    pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
    owners = pairs // FEATURES
    length = np.maximum(np.diff(chunk.offsets)[owners], DENSITY_BYTES)
    return owners, pairs % FEATURES, np.sqrt(times * DENSITY_BYTES / length), chunk.rows


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for batch in batches:
        labels = np.asarray(batch.column("label"))
        for chunk in chunks(batch.column("text")):
            found = []
            for first, slot in _slots_of(chunk):
                owner = np.searchsorted(chunk.offsets, first, "right") - 1
                found.append((owner << SLOT_BITS) | slot)
            found = np.unique(np.concatenate(found))
            label = labels[chunk.first + (found >> SLOT_BITS)]
            for kind in (0, 1):
                counts[kind] += np.bincount(found[label == kind] & ((1 << SLOT_BITS) - 1), minlength=1 << SLOT_BITS)
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[1][slots]),
                                      pa.array(counts[0][slots])], ["slot", "toxic", "other"])


def _regress(owners: np.ndarray, features: np.ndarray, values: np.ndarray, count: int, labels: np.ndarray,
             intercept: float) -> tuple[float, np.ndarray]:
    """Logistic regression on `count` scaled features, by gradient steps with momentum."""
    size = np.bincount(owners, values**2, len(labels)).max(initial=1) + 1
    rate = 4 / size
    weights, ahead, before = np.zeros(count), np.zeros(count), np.zeros(count)
    for step in range(STEPS):
        total = intercept + np.bincount(owners, values * ahead[features], len(labels))
        error = 1 / (1 + np.exp(-total)) - labels
        slope = np.bincount(features, values * error[owners], count) / len(labels) + PENALTY * ahead
        intercept -= min(1.0, 20 * rate) * error.mean()
        weights = ahead - rate * len(labels) / max(labels.sum(), 1) * slope * 0.5
        ahead, before = weights + step / (step + 3) * (weights - before), weights
    return float(intercept), weights
