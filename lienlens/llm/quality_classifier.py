"""Document quality: gradient-boosted trees on histograms of document statistics.

Workers turn each text into about twenty statistics. The trees are grown on a bounded sample of
labelled documents and flattened into arrays, one full binary tree per row, so that all documents of
a batch walk down a tree together in a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import fold, labelled_sample, read
from lienlens.llm.text_arrays import Chunk, byte_sums, chunks, range_hashes, words

TRAINING_ROWS = 30_000
GOOD_FROM = 0.3
TREES, DEPTH, LEARNING_RATE = 80, 4, 0.12
BINS = 64
LEAST_WEIGHT, SHRINKAGE = 5.0, 2.0

_SHARES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!", ".,;:?", "\"'()[]{}/\\_=+-@~^`", "\n"]
STATISTICS = len(_SHARES) + 9


@dataclass
class Trees:
    """Full binary trees: node k of a level leads to 2k + 1 and 2k + 2; the last level are the leaves."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total, rows = np.full(len(statistics), self.start), np.arange(len(statistics))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(statistics), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (statistics[rows, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality score; documents of fold 0 are never learned from."""
    documents = read(spark, base_dir, "documents")
    score = quality_score(fit_quality(documents, read(spark, base_dir, "labels")), F.col("text"))
    scored = documents.select("doc_id", (fold() == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees for documents (doc_id, text) labelled by labels (doc_id, quality).

    Learns from at most `rows` labelled documents outside fold 0. Without any label, or with labels
    of one kind only, every document gets the same score.
    """
    @F.arrow_udf("array<float>")
    def measured(text: pa.Array) -> pa.Array:
        values = text_statistics(text)
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(pa.list_(pa.float32()))

    sample = labelled_sample(documents, labels, "quality", rows).select("label", measured("text").alias("x")).toArrow()
    statistics = sample.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return grow_trees(statistics.reshape(-1, STATISTICS), sample.column("label").to_numpy().astype(float))


def quality_score(trees: Trees, text: Column) -> Column:
    """Quality from 0 to 1 of a text column; null counts as an empty text."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(trees.scores(text_statistics(text)))

    return score(text)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    rows = [_statistics(chunk) for chunk in chunks(column)]
    return np.concatenate(rows) if rows else np.zeros((0, STATISTICS), np.float32)


def _statistics(chunk: Chunk) -> np.ndarray:
    low, high = chunk.offsets[:-1], chunk.offsets[1:]

    def totals(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(flags, dtype=np.int64))
        return sums[high] - sums[low]

    size = np.maximum(high - low, 1)
    columns = []
    for letters in _SHARES:
        table = np.zeros(256, np.uint8)
        table[list(letters.encode())] = 1
        columns.append(totals(table[chunk.data]) / size)
    columns.append(totals(chunk.data >> 7) / size)

    found = words(chunk)
    owners, counts = found.documents(), np.maximum(found.counts, 1)
    repeats = np.bincount(owners[1:][(found.hashes[1:] == found.hashes[:-1]) & (owners[1:] == owners[:-1])],
                          minlength=chunk.rows)
    newlines = np.flatnonzero(chunk.data == 10)
    starts = np.unique(np.concatenate([low[high > low], newlines + 1]))
    starts = starts[starts < len(chunk.data)]
    lines = range_hashes(byte_sums(chunk.data), starts, np.append(starts[1:], len(chunk.data)))
    line_owners = np.searchsorted(chunk.offsets, starts, "right") - 1
    n_lines = np.maximum(np.bincount(line_owners, minlength=chunk.rows), 1)
    length = np.bincount(owners, found.ends - found.starts, minlength=chunk.rows) / counts
    columns += [np.log1p(high - low), np.log1p(found.counts), length, repeats / counts,
                _distinct(owners, found.hashes, chunk.rows) / counts, np.log1p(n_lines), counts / n_lines,
                _distinct(line_owners, lines, chunk.rows) / n_lines]
    return np.stack(columns, axis=1).astype(np.float32)


def _distinct(owners: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """Number of different hashes of each document."""
    keys = np.sort((owners.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)


def grow_trees(statistics: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosts logistic loss, one tree at a time, on statistics cut into at most 64 bins."""
    inner = (1 << DEPTH) - 1
    good = labels.mean() if len(labels) else 0.5
    start = float(np.log((good + 1e-3) / (1 - good + 1e-3)))
    shape = (TREES if 0 < good < 1 and len(labels) else 0, inner)
    trees = Trees(start, np.zeros(shape, np.int64), np.full(shape, np.inf, np.float32), np.zeros((shape[0], inner + 1)))
    if not shape[0]:
        return trees
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:-1])).astype(np.float32) for x in statistics.T]
    binned = np.stack([np.searchsorted(e, x) for e, x in zip(edges, statistics.T)], axis=1)
    width = binned.shape[1]
    cells = binned + np.arange(width) * BINS
    total = np.full(len(labels), start)
    for tree in range(shape[0]):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, nodes = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (width * BINS) + cells).ravel()
            g, h = (np.bincount(at, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                    for x in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + SHRINKAGE) + (all_g - g)**2 / (all_h - h + SHRINKAGE) - all_g**2 / (all_h + SHRINKAGE)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(nodes, -1).max(1) > 1e-6):
                feature, cut = divmod(int(best[k]), BINS)
                trees.features[tree, first + k], trees.limits[tree, first + k] = feature, edges[feature][cut]
            limits = trees.limits[tree][node]
            node = 2 * node + 1 + (statistics[np.arange(len(node)), trees.features[tree][node]] > limits)
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, weight))
        trees.leaves[tree] = LEARNING_RATE * g / (h + SHRINKAGE)
        total += trees.leaves[tree][leaf]
    return trees
