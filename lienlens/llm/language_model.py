"""Language model scores: an interpolated modified Kneser-Ney model of word pairs.

Three passes over the texts, each a map over whole documents:

1. Words are counted and stored as sorted hash arrays; a word's place in them is its number.
2. Pairs of word numbers are counted and stored the same way, with the number of different words
   before and after each word.
3. Workers memory-map these files and add up the log probabilities of their documents.

Counts travel as sorted arrays of some million tokens, one for each shard of the key range, and each
shard is merged and written by one task. The model grows with the text; no task and not the driver
ever holds all of it. Pairs of a very frequent first word are spread over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.shared_arrays import load_array, save_array
from lienlens.llm.tables import fold, read
from lienlens.llm.text_arrays import Chunk, chunks, mix, words
from lienlens.session import new_work_dir

HELD_OUT_FOLD = 1
SHARD_TEXT_BYTES = 48 << 20
BATCH_TOKENS = 1 << 21
END = np.uint64(0x5E17EACE0F7E4735)  # stands for the end of a text in place of a word hash

_COUNTED = "shard int, kind int, keys binary, counts binary"
_SIZES = "shard int, kind int, values array<long>"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays lie, and the totals that the formulas need."""

    folder: str
    shards: int
    offsets: tuple[int, ...] = (0,)
    tokens: int = 0
    texts: int = 0
    pair_discounts: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    word_discounts: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    pairs: int = 0
    spare: float = 1.0

    @property
    def vocabulary(self) -> int:
        return self.offsets[-1]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of hashes; -1 for words that the model has not seen."""
        shard = _hash_shard(hashes, self.shards)
        place = _look_up(self.folder, "words", shard, hashes)
        return np.where(place >= 0, place + np.array(self.offsets)[shard], -1)

    def pair_shard(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Shard of each pair; pairs of very frequent first words go to all of them."""
        first = (pairs >> np.uint64(32)).astype(np.int64)
        frequent = counts > self.tokens // (4 * self.shards)
        return np.where(frequent, _hash_shard(mix(pairs), self.shards), first * self.shards // (self.vocabulary + 1))

    def dense(self, name: str, numbers: np.ndarray) -> np.ndarray:
        """Values of an array over all word numbers."""
        shard = np.searchsorted(self.offsets, numbers, "right") - 1
        shard = np.minimum(shard, self.shards - 1)
        result = np.zeros(len(numbers), np.int64)
        for k in np.unique(shard):
            at = np.flatnonzero(shard == k)
            result[at] = load_array(self.folder, f"{name}-{k}")[numbers[at] - self.offsets[k]]
        return result


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its log probability under a model learned from all folds but fold 1."""
    documents = read(spark, base_dir, "documents")
    model = fit_language_model(documents.where(fold() != HELD_OUT_FOLD))
    scores = score_texts(documents, model)
    return scores.select("doc_id", (fold() == HELD_OUT_FOLD).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Counts the words and word pairs of all texts (text) into a new folder of shared storage.

    Words are lower-cased (A-Z) and split at white space; each text ends with an end token. Null
    and empty texts are an end alone. An empty table gives a model that knows no word.
    """
    texts = documents.select("text")
    size = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    shards = 1 + (size[0] or 0) // SHARD_TEXT_BYTES
    model = LanguageModel(new_work_dir(documents.sparkSession, "language-model"), shards, texts=size[1])
    folder = model.folder
    counted = texts.mapInArrow(partial(_count_words, shards=shards), _COUNTED)
    rows = {row["shard"]: row["values"] for row in
            counted.groupBy("shard").applyInArrow(lambda table: _write_words(table, folder), _SIZES).collect()}
    sizes = [rows.get(k, [0, 0]) for k in range(shards)]
    model = replace(model, offsets=tuple(int(x) for x in np.append(0, np.cumsum([n for n, _ in sizes]))),
                    tokens=sum(n for _, n in sizes))
    if not model.tokens:
        return model
    counted_words = model
    pairs = texts.mapInArrow(partial(_count_pairs, model=model), _COUNTED)
    neighbours = pairs.groupBy("shard").applyInArrow(lambda table: _write_pairs(table, counted_words), _COUNTED)
    totals = neighbours.groupBy("shard").applyInArrow(lambda table: _write_neighbours(table, counted_words), _SIZES)
    by_kind = {row["kind"]: row["values"] for row in totals.groupBy("kind").agg(F.expr(
        "transform(sequence(0, 4), i -> aggregate(collect_list(values), 0L, (s, x) -> s + x[i]))").alias("values")).collect()}
    word_discounts = _discounts(by_kind[1])
    kinds = np.array([by_kind[1][0], by_kind[1][1], by_kind[1][4] - by_kind[1][0] - by_kind[1][1]])
    total = sum(by_kind[0][:4])
    return replace(model, pair_discounts=_discounts(by_kind[0]), word_discounts=word_discounts, pairs=by_kind[0][4],
                   spare=float(kinds @ np.array(word_discounts[1:]) / max(by_kind[0][4], 1)) if total else 1.0)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of documents (doc_id, text).

    Both scores are log10 probabilities of the whole text with its end: base_score from smoothed
    word counts, score from the model. Null and empty texts are an end alone.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_score, model=model), _SCORES)


def _discounts(counts: list[int]) -> tuple[float, ...]:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many items were seen one to four times."""
    n1, n2, n3, n4 = (max(x, 1) for x in counts[:4])
    share = n1 / (n1 + 2 * n2)
    return (0.0, *(float(np.clip(k - (k + 1) * share * more / less, 0.05 * k, 0.95 * k))
                   for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))))


def _hash_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _look_up(folder: str, name: str, shard: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted array of its shard, or -1."""
    result = np.full(len(keys), -1, np.int64)
    for k in np.unique(shard):
        at = np.flatnonzero(shard == k)
        at = at[np.argsort(keys[at])]
        stored = load_array(folder, f"{name}-{k}")
        if len(stored):
            place = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
            result[at] = np.where(stored[place] == keys[at], place, -1)
    return result


def _tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each document, and the places of the ends."""
    found = words(chunk)
    ends = found.bounds[1:] + np.arange(chunk.rows)
    hashes = np.empty(len(found.hashes) + chunk.rows, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[ends] = False
    hashes[inside], hashes[ends] = found.hashes, END
    return hashes, ends


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their total counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _row(shard: int, kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([shard], pa.int32()), pa.array([kind], pa.int32()), pa.array([keys.tobytes()], pa.binary()),
        pa.array([counts.tobytes()], pa.binary())], ["shard", "kind", "keys", "counts"])


def _sharded(keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each shard: keys seen once first, then the others with their counts."""
    for k in np.unique(shard):
        here = shard == k
        once, more = here & (counts == 1), here & (counts > 1)
        yield _row(int(k), 0, np.concatenate([keys[once], keys[more]]), counts[more].astype(np.uint32))


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = [], []
    for key, count in zip(table.column("keys"), table.column("counts")):
        key, count = np.frombuffer(key.as_buffer(), np.uint64), np.frombuffer(count.as_buffer(), np.uint32)
        keys.append(key)
        counts.append(np.concatenate([np.ones(len(key) - len(count), np.uint32), count]))
    return _summed(np.concatenate(keys), np.concatenate(counts))


def _count_words(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for hashes in _batched(_tokens(chunk)[0] for batch in batches for chunk in chunks(batch.column("text"))):
        keys, counts = _summed(hashes)
        yield from _sharded(keys, counts, _hash_shard(keys, shards))


def _batched(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= BATCH_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _write_words(table: pa.Table, folder: str) -> pa.Table:
    shard = table.column("shard")[0].as_py()
    keys, counts = _merged(table)
    save_array(folder, f"words-{shard}", keys)
    save_array(folder, f"counts-{shard}", counts)
    return _totals(shard, 0, [len(keys), int(counts.sum())])


def _totals(shard: int, *kinds_and_values) -> pa.Table:
    kinds, values = kinds_and_values[::2], kinds_and_values[1::2]
    return pa.table({"shard": pa.array([shard] * len(kinds), pa.int32()), "kind": pa.array(kinds, pa.int32()),
                     "values": pa.array([[int(x) for x in v] for v in values], pa.list_(pa.int64()))})


def _pairs(numbers: np.ndarray, ends: np.ndarray, start: int) -> np.ndarray:
    """Number of the word before each token; `start` before the first one of a text."""
    before = np.empty(len(numbers), np.int64)
    before[1:] = numbers[:-1]
    before[np.append(0, ends[:-1] + 1)] = start
    return before


def _count_pairs(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    def pairs(chunk: Chunk) -> np.ndarray:
        hashes, ends = _tokens(chunk)
        numbers = model.numbers(hashes)
        before = _pairs(numbers, ends, model.vocabulary)
        return (before.astype(np.uint64) << np.uint64(32)) | numbers.astype(np.uint64)

    for keys in _batched(pairs(chunk) for batch in batches for chunk in chunks(batch.column("text"))):
        keys, counts = _summed(keys)
        yield from _sharded(keys, counts, model.pair_shard(keys, _first_counts(model, keys)))


def _first_counts(model: LanguageModel, pairs: np.ndarray) -> np.ndarray:
    first = (pairs >> np.uint64(32)).astype(np.int64)
    known = first < model.vocabulary
    counts = np.full(len(pairs), model.texts)
    counts[known] = model.dense("counts", first[known])
    return counts


def _write_pairs(table: pa.Table, model: LanguageModel) -> pa.Table:
    """Writes one shard of pairs; returns the kinds of words around each word, and counts of counts."""
    shard = table.column("shard")[0].as_py()
    keys, counts = _merged(table)
    save_array(model.folder, f"pairs-{shard}", keys)
    save_array(model.folder, f"pair_counts-{shard}", counts)
    rows = [_row(0, 0, np.arange(5, dtype=np.uint64), np.append(
        np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(keys)).astype(np.int64))]
    second = _summed(keys & np.uint64(0xFFFFFFFF))
    first = keys >> np.uint64(32)
    around = [second, *(_summed(first[counts == k] if k < 3 else first[counts >= 3]) for k in (1, 2, 3))]
    for kind, (numbers, n) in enumerate(around, 1):
        part = np.minimum(np.searchsorted(model.offsets, numbers.astype(np.int64), "right") - 1, model.shards - 1)
        for k in np.unique(part):
            rows.append(_row(int(k), kind, numbers[part == k].astype(np.uint32), n[part == k].astype(np.uint32)))
    return pa.Table.from_batches(rows)


def _write_neighbours(table: pa.Table, model: LanguageModel) -> pa.Table:
    """Writes, for a range of words, how many kinds of words stand before and after each."""
    shard = table.column("shard")[0].as_py()
    low, high = model.offsets[shard], model.offsets[shard + 1] + (shard == model.shards - 1)
    dense = np.zeros((5, high - low), np.int64)
    totals = np.zeros(5, np.int64)
    for kind, numbers, counts in zip(table.column("kind").to_pylist(), table.column("keys"), table.column("counts")):
        if kind:
            dense[kind][np.frombuffer(numbers.as_buffer(), np.uint32).astype(np.int64) - low] += np.frombuffer(
                counts.as_buffer(), np.uint32)
        else:
            totals += np.frombuffer(counts.as_buffer(), np.int64)
    for kind, name in enumerate(("before", "after_once", "after_twice", "after_more"), 1):
        save_array(model.folder, f"{name}-{shard}", dense[kind].astype(np.uint32))
    seen = np.bincount(np.minimum(dense[1], 5), minlength=6)
    return _totals(shard, 0, totals, 1, [*seen[1:5], seen[1:].sum()])


def _score(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            hashes, ends = _tokens(chunk)
            numbers = model.numbers(hashes) if model.tokens else np.full(len(hashes), -1)
            known = numbers >= 0
            counts = np.zeros(len(hashes), np.int64)
            counts[known] = model.dense("counts", numbers[known])
            base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
            chance = np.log10(_probabilities(model, numbers, counts, ends))
            starts = np.append(0, ends[:-1] + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(chunk.first, chunk.rows), pa.array(np.diff(np.append(-1, ends))),
                *(pa.array(np.add.reduceat(x, starts)) for x in (known.astype(np.int64), base, chance))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _probabilities(model: LanguageModel, numbers: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Probability of each token after the one before it."""
    result = np.full(len(numbers), model.spare / (model.vocabulary + 1))
    if not model.tokens:
        return result
    known = np.flatnonzero(numbers >= 0)
    before = model.dense("before", numbers[known])
    result[known] += (before - np.array(model.word_discounts)[np.minimum(before, 3)]) / model.pairs

    first = _pairs(numbers, ends, model.vocabulary)
    context = np.flatnonzero(first >= 0)
    first_counts = np.empty(len(numbers), np.int64)
    first_counts[1:] = counts[:-1]
    first_counts[first == model.vocabulary] = model.texts
    seen = first_counts[context]
    discounts = np.array(model.pair_discounts)
    spare = sum(discount * model.dense(name, first[context]) for discount, name in
                zip(discounts[1:], ("after_once", "after_twice", "after_more")))
    result[context] *= spare / seen
    both = np.flatnonzero((first >= 0) & (numbers >= 0))
    keys = (first[both].astype(np.uint64) << np.uint64(32)) | numbers[both].astype(np.uint64)
    shard = model.pair_shard(keys, first_counts[both])
    place = _look_up(model.folder, "pairs", shard, keys)
    pair_counts = np.zeros(len(both), np.int64)
    for k in np.unique(shard):
        at = np.flatnonzero((shard == k) & (place >= 0))
        pair_counts[at] = load_array(model.folder, f"pair_counts-{k}")[place[at]]
    result[both] += (pair_counts - discounts[np.minimum(pair_counts, 3)]) / first_counts[both]
    return result
