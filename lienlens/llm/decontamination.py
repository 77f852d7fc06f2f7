"""Benchmark decontamination: which document words repeat a passage of a benchmark item.

A prefix-filtered containment join. Every window of item words is a set of short word sequences
(shingles). A document that contains the window contains all of them, so it is enough to look for the
window's rarest one: shingles are counted over all documents, each window is filed under its rarest,
and only documents with that shingle are candidates. The shingle's place in the window then gives the
only possible start (positional bound), which must leave room for the whole window (length bound),
and the words of the window are compared one by one.

The benchmark is a query set of its own: it is read in blocks of bounded size, and every block is held
against all documents, which are never shuffled with their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import read
from lienlens.llm.text_arrays import NOT_ALPHANUMERIC, chunks, sequence_hashes, words

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BLOCK_BYTES = 4 << 20
_SIEVE_BITS = 20

_COUNTS = "place long, n long"
_HITS = ("doc_id long, text_key long, n_words long, ranges array<struct<first:int,last:int>>, "
         "items array<string>")


@dataclass
class Windows:
    """Distinct windows of a block of items, ordered by the shingle they are filed under."""

    lengths: np.ndarray
    hashes: np.ndarray
    items: list[list[str]]
    keys: np.ndarray
    key_words: np.ndarray
    key_places: np.ndarray


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of words it shares with benchmark items, and a digest of these items."""
    found = benchmark_overlap(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit, ranges and items of every document (doc_id, text).

    n_hit counts the words inside any occurrence of a window of an item (item_id, text): its
    `window_words` consecutive words, or all words of a shorter item. `ranges` are the hit stretches
    by word number, last one excluded; `items` are the ids of the items, sorted as text. Words are
    lower-cased letters and digits. Null and empty texts have no words, items without a text or an
    id are ignored, and document rows that are equal in id and words give one row.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("item_id").cast("string"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    hits = None
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        index = _file_by_rarest(documents, _windows(items, window_words))
        found = documents.mapInArrow(partial(_find, index=index, every_row=block == 0), _HITS)
        hits = found if hits is None else hits.union(found)
    merged = hits.groupBy("doc_id", "text_key", "n_words").agg(
        F.array_sort(F.flatten(F.collect_set("ranges"))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.expr("""aggregate(ranges, named_struct('n', 0L, 'end', 0), (s, r) -> named_struct(
        'n', s.n + greatest(0, r.last - greatest(r.first, s.end)), 'end', greatest(r.last, s.end)), s -> s.n)""")
    return merged.select("doc_id", "n_words", hit.alias("n_hit"), "ranges", "items")


def _windows(items: pa.Table, window_words: int) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Lengths, word hashes (one row each) and item ids of the distinct windows."""
    owners: dict[bytes, set[str]] = {}
    names = items.column("item_id").to_pylist()
    for chunk in chunks(items.column("text")):
        found = words(chunk, NOT_ALPHANUMERIC)
        for row, (low, high) in enumerate(zip(found.bounds, found.bounds[1:])):
            size = min(window_words, high - low)
            for start in range(low, high - size + 1) if size else ():
                owners.setdefault(found.hashes[start:start + size].tobytes(), set()).add(names[chunk.first + row])
    lengths = np.array([len(x) // 8 for x in owners], np.int64)
    hashes = np.zeros((len(owners), window_words), np.uint64)
    for row, window in enumerate(owners):
        hashes[row, :lengths[row]] = np.frombuffer(window, np.uint64)
    return lengths, hashes, [sorted(x) for x in owners.values()]


def _file_by_rarest(documents: DataFrame, windows: tuple) -> Windows:
    """Counts the windows' shingles over all documents and files each window under its rarest."""
    lengths, hashes, items = windows
    sizes = np.minimum(lengths, SHINGLE_WORDS)
    candidates = []
    for size in range(1, SHINGLE_WORDS + 1):
        rows = np.flatnonzero(sizes == size)
        for place in range(hashes.shape[1] - size + 1):
            fit = rows[lengths[rows] >= place + size]
            if len(fit):
                shingle = sequence_hashes(np.ascontiguousarray(hashes[fit, place:place + size]).ravel(), size)[::size]
                candidates.append((fit, np.full(len(fit), place), shingle, np.full(len(fit), size)))
    if not candidates:
        none = np.zeros(0, np.int64)
        return Windows(none, hashes, [], none.astype(np.uint64), none, none)
    window, place, shingle, size = (np.concatenate(x) for x in zip(*candidates))
    keys, first = np.unique(shingle, return_index=True)
    counts = np.zeros(len(keys), np.int64)
    for at, n in (documents.mapInArrow(partial(_count, keys=keys, key_words=size[first]), _COUNTS)
                  .groupBy("place").agg(F.sum("n")).collect()):
        counts[at] = n
    order = np.lexsort((shingle, counts[np.searchsorted(keys, shingle)], window))
    rarest = order[np.unique(window[order], return_index=True)[1]]
    rarest = rarest[np.argsort(shingle[rarest], kind="stable")]
    rows = window[rarest]
    return Windows(lengths[rows], hashes[rows], [items[x] for x in rows], shingle[rarest], size[rarest], place[rarest])


def _matches(hashes: np.ndarray, keys: np.ndarray, key_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word number, shingle) of every place where one of the sorted shingles stands."""
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[(keys & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)] = True
    for size in np.unique(key_words):
        shingles = sequence_hashes(hashes, int(size))
        at = np.flatnonzero(sieve[(shingles & np.uint64((1 << _SIEVE_BITS) - 1)).astype(np.int64)])
        found = shingles[at]
        near = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        same = keys[near] == found
        yield at[same], found[same]


def _count(batches: Iterator[pa.RecordBatch], keys: np.ndarray, key_words: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(keys), np.int64)
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            for _, found in _matches(words(chunk, NOT_ALPHANUMERIC).hashes, keys, key_words):
                counts += np.bincount(np.searchsorted(keys, found), minlength=len(keys))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])


def _find(batches: Iterator[pa.RecordBatch], index: Windows, every_row: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for chunk in chunks(batch.column("text")):
            found = words(chunk, NOT_ALPHANUMERIC)
            starts, ends, windows, owners = _occurrences(found, index)
            ranges: list[list[dict]] = [[] for _ in range(chunk.rows)]
            items: list[set[str]] = [set() for _ in range(chunk.rows)]
            for owner, first, last in _stretches(starts, ends, owners):
                ranges[owner].append({"first": first - int(found.bounds[owner]), "last": last - int(found.bounds[owner])})
            for pair in np.unique(owners * max(len(index.items), 1) + windows).tolist():
                owner, window = divmod(pair, len(index.items))
                items[owner].update(index.items[window])
            sums = np.append(np.uint64(0), np.cumsum(found.hashes * (2 * np.arange(len(found.hashes), dtype=np.uint64) + np.uint64(1))))
            places = np.append(np.uint64(0), np.cumsum(found.hashes))
            low, high = found.bounds[:-1], found.bounds[1:]
            keys = sums[high] - sums[low] - 2 * low.astype(np.uint64) * (places[high] - places[low])
            keep = np.arange(chunk.rows) if every_row else np.array([i for i, x in enumerate(ranges) if x], np.int64)
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(keep + chunk.first)), pa.array(keys.view(np.int64)[keep]), pa.array(found.counts[keep]),
                pa.array([ranges[i] for i in keep], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                pa.array([sorted(items[i]) for i in keep], pa.list_(pa.string()))],
                ["doc_id", "text_key", "n_words", "ranges", "items"])


def _occurrences(found, index: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, end, window and document of every occurrence of a window."""
    none = np.zeros(0, np.int64)
    places, filed = [none], [none]
    if len(index.keys):
        for at, shingle in _matches(found.hashes, index.keys, index.key_words):
            low, high = (np.searchsorted(index.keys, shingle, side) for side in ("left", "right"))
            many = high - low
            places.append(np.repeat(at, many))
            filed.append(np.repeat(low - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum()))
    at, window = np.concatenate(places), np.concatenate(filed)
    owner = np.searchsorted(found.bounds, at, "right") - 1
    start = at - index.key_places[window]
    end = start + index.lengths[window]
    fits = (start >= found.bounds[owner]) & (end <= found.bounds[owner + 1])
    start, end, window, owner = start[fits], end[fits], window[fits], owner[fits]
    same = np.ones(len(start), bool)
    for step in range(index.hashes.shape[1]):
        here = np.flatnonzero(same & (start + step < end))
        same[here] = found.hashes[start[here] + step] == index.hashes[window[here], step]
    return start[same], end[same], window[same], owner[same]


def _stretches(starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Document, first word and end of each unbroken stretch of hit words."""
    if not len(starts):
        return
    order = np.argsort(starts, kind="stable")
    starts, ends, owners = starts[order], np.maximum.accumulate(ends[order]), owners[order]
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > ends[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    yield from zip(owners[first].tolist(), starts[first].tolist(), ends[last].tolist())
