"""Near-duplicate documents: an exact Jaccard join on word shingles, cut into vertical fragments.

All shingle hashes have one global order, which is cut into fragments. Each fragment counts on its
own how many of a document's shingles also occur elsewhere. Summed per document, these partial
counts rule out every document that shares too little with the rest of the table to have a partner,
and only what remains is joined:

1. Documents with equal sets form a class, and one of them stands for it.
2. The remaining sets are ordered by rarity. Two similar sets share one of their rarest shingles,
   and its place in both bounds their overlap.
3. The partial overlaps of candidate pairs are counted per fragment and summed per pair.

Candidates are drawn in a few rounds between one leader and the others of a shingle, and then
between all documents of a shingle that are still in different components. A group of thousands of
copies so costs about one pair for each copy, yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.components import connected_components
from lienlens.llm.tables import read, with_ids, written
from lienlens.llm.text_arrays import chunks, shingles, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
FRAGMENT_TEXT_BYTES = 24 << 20
BATCH_SHINGLES = 1 << 21
BATCH_DOCUMENTS = (1 << 16) - 1
LEADER_ROUNDS = 2
SET_PARTS = 8

_TOKEN_BITS = np.uint64(2**64 - 2**16)  # the rest holds a document's place in its batch
_FRAGMENTS = "fragment int, batch long, tokens binary, owners binary, repeated binary, documents binary"
_COUNTED = "batch long, owners binary, shared binary, documents binary"
_COUNTS = "doc_id long, n_shingles long, shared long"
_PARTS = "doc_id long, n int, class_a long, class_b long, part int, tokens array<long>"


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near copies."""
    return similar_documents(read(spark, base_dir, "documents"))


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document (doc_id, text).

    Two documents link when their distinct word shingles have a Jaccard similarity of at least
    `percent`; component_id is the smallest doc_id reachable by links. A text of fewer words than
    a shingle is one shingle; null and empty texts have none and link with nothing. Rows without a
    doc_id are left out, and rows that repeat one count once, with their greatest text.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    size = documents.agg(F.count("*").alias("rows"), F.countDistinct("doc_id").alias("ids"),
                         F.sum(F.octet_length("text")).alias("bytes")).first()
    if size["rows"] != size["ids"]:
        documents = documents.groupBy("doc_id").agg(F.max("text").alias("text"))
    fragments = 1 + (size["bytes"] or 0) // FRAGMENT_TEXT_BYTES
    counts = (documents.mapInArrow(partial(_cut, shingle_words=shingle_words, fragments=fragments), _FRAGMENTS)
              .repartition(fragments, "fragment").groupBy("fragment").applyInArrow(_count_shared, _COUNTED)
              .groupBy("batch").applyInArrow(_sum_counts, _COUNTS))
    counts = written(counts)
    possible = counts.where(f"100 * shared >= {percent} * n_shingles").select("doc_id")
    parts = written(with_ids(documents, possible)
                    .mapInArrow(partial(_sets, shingle_words=shingle_words), _PARTS))

    classes = written(parts.where("part = 0").groupBy("class_a", "class_b", "n")
                      .agg(F.min("doc_id").alias("first_id")))  # as a table: the join can then split a large class
    members = (parts.where("part = 0").join(classes, ["class_a", "class_b", "n"])
               .select("doc_id", "first_id"))
    sets = parts.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    components = _link(written(sets.select("doc_id", "n", "part", "tokens")), percent)
    found = members.join(components, members.first_id == components.node, "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component_id"))
    return (documents.select("doc_id").join(counts, "doc_id", "left").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def _link(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that have a similar one."""
    places = written(_rarest_places(sets, percent))
    labels = places.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component")).distinct()
    for turn in range(LEADER_ROUNDS + 1):
        now = places.join(labels, places.doc_id == labels.node).drop("node")
        leaders = now.groupBy("token").agg(
            F.min(F.struct("place", F.xxhash64("doc_id", F.lit(turn)).alias("turn"), "doc_id", "n", "component"))
            .alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
        leaders = leaders.where("low < high").select("token", "leader.*")
        if turn == LEADER_ROUNDS:  # every pair across components has a side outside the leader's
            outside = now.join(leaders.select("token", F.col("component").alias("main")), "token")
            leaders = outside.where("component <> main").drop("main")
        pairs = (now.alias("x").join(leaders.alias("y"), "token").where("x.component <> y.component")
                 .where(f"(100 + {percent}) * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)")
                 .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                 .distinct())
        links = _similar_pairs(pairs, sets, percent)
        old_a, old_b = (labels.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in "ab")
        merged = connected_components(links.join(old_a, "a").join(old_b, "b")
                                      .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("merged"))
        labels = written(labels.join(merged, "component", "left")
                         .select("node", F.coalesce("merged", "component").alias("component")))
    return labels


def _rarest_places(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each set that a similar set must share one of, with their place by rarity.

    Shingles of one set only come first in that order; they take up places but find nothing.
    """
    each = sets.select("doc_id", F.explode("tokens").alias("token"))
    common = each.groupBy("token").count().where("count > 1")
    ordered = each.join(common, "token").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("count", "token"))).alias("common"))
    ordered = ordered.join(sets.select("doc_id", "n").distinct(), "doc_id")
    needed = f"n - int(ceil({percent} * n / 100)) + 1 - (n - size(common))"
    return ordered.select("doc_id", "n", (F.col("n") - F.size("common")).alias("before"), F.posexplode(
        F.expr(f"slice(common, 1, greatest(0, {needed}))")).alias("at", "entry")).select(
        "doc_id", "n", (F.col("before") + F.col("at")).alias("place"), F.col("entry.token").alias("token"))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity, by partial overlaps counted per part and summed.

    Later rounds have few candidates, so only the sets that a pair names are moved to it.
    """
    pairs = written(pairs)
    sets = with_ids(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "part", F.col("tokens").alias("in_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "part", F.col("tokens").alias("in_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "part"]).groupBy("a", "b", "n_a", "n_b")
               .agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("both")))
    return overlap.where(f"100 * both >= {percent} * (n_a + n_b - both)").select("a", "b")


def _distinct(owners: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, shingle) pairs, ordered by shingle."""
    order = np.argsort(tokens, kind="stable")
    owners, tokens = owners[order], tokens[order]
    first = np.ones(len(tokens), bool)
    first[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
    return owners[first], tokens[first]


def _cut(batches: Iterator[pa.RecordBatch], shingle_words: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """The shingles of some thousand documents at a time, one row for each fragment of the order.

    A shingle of several of these documents is sent once and counted as shared here, so a very
    common one costs one value for each batch, not for each document.
    """
    ids, sizes, keys, rows, size = [], [], [], 0, 0
    for batch in batches:
        numbers = np.asarray(batch.column("doc_id"), np.int64)
        for chunk in chunks(batch.column("text")):
            if rows and (rows + chunk.rows > BATCH_DOCUMENTS or size > BATCH_SHINGLES):
                yield from _fragments(np.concatenate(ids), np.concatenate(sizes), np.concatenate(keys), fragments)
                ids, sizes, keys, rows, size = [], [], [], 0, 0
            owners, tokens = _distinct(*shingles(words(chunk), shingle_words))
            ids.append(numbers[chunk.first:chunk.first + chunk.rows])
            sizes.append(np.bincount(owners, minlength=chunk.rows))
            keys.append((tokens & _TOKEN_BITS) | (owners + rows).astype(np.uint64))
            rows, size = rows + chunk.rows, size + len(tokens)
    if rows:
        yield from _fragments(np.concatenate(ids), np.concatenate(sizes), np.concatenate(keys), fragments)


def _fragments(ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, fragments: int) -> Iterator[pa.RecordBatch]:
    """Rows of one batch from its keys (shingle and document in one number), and a last one about its documents."""
    keys.sort()
    bounds = np.array([(k << 64) // fragments for k in range(1, fragments)], np.uint64) & _TOKEN_BITS
    bounds = [0, *np.searchsorted(keys, bounds), len(keys)]
    known = np.zeros(len(ids), np.int64)

    def row(fragment: int, *values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([fragment], pa.int32()), pa.array([int(ids[0])]), *(pa.array([x.tobytes()], pa.binary()) for x in values)],
            [x.split()[0] for x in _FRAGMENTS.split(", ")])

    none = np.zeros(0, np.int64)
    for k, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low == high:
            continue
        tokens, owners = keys[low:high] >> np.uint64(16), keys[low:high].astype(np.uint16)
        new = np.append(True, tokens[1:] != tokens[:-1])
        single = new & np.append(new[1:], True)
        known += np.bincount(owners[~single], minlength=len(ids))
        tokens = tokens.astype(np.uint32)
        yield row(k, tokens[single], owners[single], tokens[new & ~single], none)
    yield row(0, none, none, none, np.stack([ids, sizes, known]))


def _count_shared(table: pa.Table) -> pa.Table:
    """How many shingles of one fragment each document shares with documents of other batches."""
    column = {name: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)] for name, kind in (
        ("tokens", np.uint32), ("owners", np.uint16), ("repeated", np.uint32))}
    values = np.concatenate(column["tokens"] + 2 * column["repeated"])
    values.sort()
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    owners, counts = [], []
    for tokens, own in zip(column["tokens"], column["owners"]):
        at = np.minimum(np.searchsorted(shared, tokens), max(len(shared) - 1, 0))
        met = np.bincount(own[shared[at] == tokens] if len(shared) else own[:0])
        own = np.flatnonzero(met)
        owners.append(own.astype(np.uint16).tobytes())
        counts.append(met[own].astype(np.uint32).tobytes())
    return pa.table({"batch": table.column("batch"), "owners": pa.array(owners, pa.binary()),
                     "shared": pa.array(counts, pa.binary()), "documents": table.column("documents")})


def _sum_counts(table: pa.Table) -> pa.Table:
    """Sums the partial counts of one batch of documents over all fragments; those without shingles drop out."""
    owners, shared, documents = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])
                                 for name, kind in (("owners", np.uint16), ("shared", np.uint32), ("documents", np.int64)))
    ids, sizes, known = documents.reshape(3, -1)
    shared = known + np.bincount(owners, shared, len(ids)).astype(np.int64)
    return pa.table({"doc_id": ids[sizes > 0], "n_shingles": sizes[sizes > 0], "shared": shared[sizes > 0]})


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each document, in parts by hash range, with two sums that name the set."""
    for batch in batches:
        keys = np.asarray(batch.column("doc_id"), np.int64)
        for chunk in chunks(batch.column("text")):
            owners, tokens = _distinct(*shingles(words(chunk), shingle_words))
            part = (tokens >> np.uint64(61)).astype(np.int64)
            slot = owners * SET_PARTS + part
            order = np.argsort(slot, kind="stable")
            tokens = tokens[order]
            sizes = np.bincount(slot, minlength=chunk.rows * SET_PARTS)
            sums = [np.zeros(chunk.rows, np.uint64) for _ in range(2)]
            ends = np.cumsum(np.bincount(owners, minlength=chunk.rows))
            for total, weight in zip(sums, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                running = np.zeros(len(tokens) + 1, np.uint64)
                mixed = tokens ^ np.uint64(weight)
                np.cumsum(mixed * mixed ^ (mixed >> np.uint64(17)), out=running[1:])
                total[:] = running[ends] - running[np.append(0, ends[:-1])]
            n = np.bincount(owners, minlength=chunk.rows).astype(np.int32)
            kept = np.repeat(n > 0, SET_PARTS)
            rows = np.repeat(np.arange(chunk.rows), SET_PARTS)[kept]
            offsets = np.append(0, np.cumsum(sizes[kept])).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[chunk.first:chunk.first + chunk.rows][rows]), pa.array(n[rows]),
                pa.array(sums[0].view(np.int64)[rows]), pa.array(sums[1].view(np.int64)[rows]),
                pa.array(np.tile(np.arange(SET_PARTS, dtype=np.int32), chunk.rows)[kept]),
                pa.ListArray.from_arrays(offsets, tokens.view(np.int64))], [x.split()[0] for x in _PARTS.split(", ")])
