"""Prefix trie of conversations: which openings they share, and how many tokens a shared cache would save.

A conversation becomes one binary key, 16 bytes for each turn, so that sorted keys put common openings
side by side. Two neighbours share as many turns as their keys have whole codes in common, and this
length is an edge between them. Each task takes a range of the sorted keys and joins neighbours by
union-find, the deepest edges first; every merge makes a branching node of the trie.

Nodes on the first or the last key of a range may go on in the next one. They are contracted to the
few that hold something, sorted again and merged in the same way, until one task sees both ends of
all of them. What travels grows with the number of ranges, not with the conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienlens.llm.tables import written

CODE_BYTES = 16  # 12 of a digest of role and text, 4 of the text's length
TASK_BYTES = 4 << 20  # of keys that one task sorts into a forest
PIECE_IDS = 512
MOST_BROADCAST_BYTES = 8 << 20
NOBODY = 2**63 - 1

_ITEM = "key binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
_NODE = f"open boolean, {_ITEM}, depth long, parent_key binary, parent_conv_id long"


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in turns (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first; turns of equal number stand in a fixed order. Null roles
    and texts count as empty. `conversations` (conv_id) may name conversations without turns, which
    belong to the root alone; rows without a conv_id are left out, and an empty table gives no node.

    conv_id is the smallest member of a node and n_convs their number, depth its number of turns and
    parent_conv_id the conv_id of the node one turn up. n_children and n_leaves count its children and
    the childless nodes under it. saved_tokens sums, over the node and all under it, the bytes of the
    last text times the members that need not read it again. ends_sha256 is a digest of the members
    that end there.
    """
    keys = written(_conversation_keys(turns, conversations))
    size = keys.agg(F.sum(F.length("key") + CODE_BYTES)).first()[0]
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + (size or 0) // TASK_BYTES)
    items = written(keys.repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id")
                    .mapInArrow(_pack, _ITEM))
    levels, pieces = [], True
    while parts:
        ordered = items.repartitionByRange(parts, "key") if parts > 1 else items.repartition(1)
        nodes = written(ordered.sortWithinPartitions("key", "conv_id")
                        .mapInArrow(partial(_forest, pieces=pieces, whole=parts == 1), _NODE))
        levels.append(nodes.where("NOT open"))
        items, pieces = nodes.where("open").select(*[x.split()[0] for x in _ITEM.split(", ")]), False
        size = items.agg(F.sum(F.length("key") + CODE_BYTES)).first()[0]
        parts = 0 if size is None else max(1, min(1 + size // TASK_BYTES, parts // 2))
    return _with_parents(levels)


def _conversation_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")), 1, 24)
    code = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", code.alias("code")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("at")), lambda x: x["code"])
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("key"))


def _with_parents(levels: list[DataFrame]) -> DataFrame:
    """The closed nodes of all levels; a parent that closed on a later level is looked up by its key."""
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    if len(levels) > 1:
        later = levels[1]
        for level in levels[2:]:
            later = later.union(level)
        later = later.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("later_id"))
        if (later.agg(F.sum(F.length("parent_key") + CODE_BYTES)).first()[0] or 0) <= MOST_BROADCAST_BYTES:
            later = F.broadcast(later)
        waiting = nodes.where("parent_key IS NOT NULL").join(later, "parent_key", "left")
        nodes = nodes.where("parent_key IS NULL").unionByName(
            waiting.withColumn("parent_conv_id", F.col("later_id")).drop("later_id"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.col("ends").alias("ends_sha256"))


def _batch(columns: dict[str, object], schema: str) -> pa.RecordBatch:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kinds[kind]) for name, kind in fields],
                                      [name for name, _ in fields])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to 512 conversations with equal keys as one row, their ids as text in `ends`."""
    for batch in batches:
        keys, ids = batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [0] if keys else []
        for k in range(1, len(keys)):
            if keys[k] != keys[k - 1] or k - starts[-1] == PIECE_IDS:
                starts.append(k)
        runs = list(zip(starts, [*starts[1:], len(keys)]))
        none = [0] * len(runs)
        yield _batch({"key": [keys[a] for a, _ in runs], "conv_id": [ids[a] for a, _ in runs],
                      "n_convs": [b - a for a, b in runs], "n_children": none, "n_leaves": none, "saved_tokens": none,
                      "ends": [",".join(map(str, ids[a:b])) for a, b in runs]}, _ITEM)


class _Items:
    """Sorted rows with equal keys as one item: sums, the smallest id, and the digest of the ids that end there."""

    def __init__(self, batches: Iterator[pa.RecordBatch], pieces: bool) -> None:
        self.keys: list[bytes] = []
        self.ends: list[str | None] = []
        self.first: list[int] = []
        self.sums: list[list[int]] = []
        digest = None
        for batch in batches:
            sums = zip(*(batch.column(x).to_pylist() for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
            for key, first, ends, values in zip(*(batch.column(x).to_pylist() for x in ("key", "conv_id", "ends")), sums):
                if not self.keys or key != self.keys[-1]:
                    if digest is not None:
                        self.ends[-1] = digest.hexdigest()
                    digest = hashlib.sha256(ends.encode()) if pieces else None
                    self.keys.append(key)
                    self.ends.append(ends)
                    self.first.append(first)
                    self.sums.append(list(values))
                    continue
                self.first[-1] = min(self.first[-1], first)
                self.sums[-1] = [a + b for a, b in zip(self.sums[-1], values)]
                if pieces:
                    digest.update(b"," + ends.encode())
                else:
                    self.ends[-1] = self.ends[-1] or ends
        if digest is not None:
            self.ends[-1] = digest.hexdigest()


def _forest(batches: Iterator[pa.RecordBatch], pieces: bool, whole: bool) -> Iterator[pa.RecordBatch]:
    """All nodes over a sorted range of items; `whole` says that no other range exists.

    Nodes that may go on in another range are left open: they carry only what does not hang on
    another open node, and those that carry nothing are dropped.
    """
    items = _Items(batches, pieces)
    if not items.keys:
        return
    data = np.frombuffer(b"".join(items.keys), np.uint8)
    offsets = np.append(0, np.cumsum([len(key) for key in items.keys]))
    depth, parent, spelt = join_neighbours(np.diff(offsets) // CODE_BYTES, _common_turns(data, offsets))
    nodes, own = len(depth), len(items.keys)
    first = np.full(nodes, NOBODY)
    first[:own] = items.first
    convs, children, leaves, saved = np.zeros((4, nodes), np.int64)
    for column, values in zip((convs, children, leaves, saved), np.array(items.sums).T):
        column[:own] = values
    is_open = np.zeros(nodes, bool)
    for node in () if whole else (0, own - 1):
        while node >= 0 and not is_open[node]:
            is_open[node], node = True, parent[node]

    last = offsets[spelt] + depth * CODE_BYTES
    text_bytes = np.zeros(nodes, np.int64)
    below = np.flatnonzero(depth)
    for byte in range(4):
        text_bytes[below] = text_bytes[below] << 8 | data[last[below] - 4 + byte]
    order = np.flatnonzero(~is_open)
    order = order[np.argsort(-depth[order], kind="stable")]
    for at in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1) if len(order) else ():
        leaves[at] = np.where(children[at] == 0, 1, leaves[at])
        saved[at] += (convs[at] - 1) * text_bytes[at]
        at = at[parent[at] >= 0]
        np.minimum.at(first, parent[at], first[at])
        np.add.at(children, parent[at], 1)
        for column in (convs, leaves, saved):
            np.add.at(column, parent[at], column[at])

    kept = np.flatnonzero(~is_open | (convs > 0) | (children > 0))
    waits = ~is_open[kept] & (parent[kept] >= 0) & is_open[parent[kept]]
    named = is_open[kept] | (not pieces)
    nothing = hashlib.sha256(b"").hexdigest()
    ends = [items.ends[k] if k < own else None for k in kept.tolist()]
    key = [data[offsets[spelt[k]]:last[k]].tobytes() if name else None for k, name in zip(kept.tolist(), named.tolist())]
    above = [data[offsets[spelt[k]]:last[k] - CODE_BYTES].tobytes() if wait else None
             for k, wait in zip(kept.tolist(), waits.tolist())]
    known = ~waits & ~is_open[kept] & (parent[kept] >= 0)
    yield _batch({
        "open": is_open[kept], "key": key, "conv_id": first[kept], "n_convs": convs[kept], "n_children": children[kept],
        "n_leaves": leaves[kept], "saved_tokens": saved[kept], "depth": depth[kept], "parent_key": above,
        "ends": [end if end or opened else nothing for end, opened in zip(ends, is_open[kept].tolist())],
        "parent_conv_id": np.ma.masked_array(first[parent[kept]], ~known).tolist()}, _NODE)


def _common_turns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of whole turns that each key shares with the next one."""
    codes = data.reshape(-1, CODE_BYTES).view(np.uint64)
    begins, sizes = offsets // CODE_BYTES, np.diff(offsets) // CODE_BYTES
    common = np.zeros(len(sizes) - 1, np.int64)
    same = np.arange(len(common))
    while len(same):
        turn = common[same[0]]
        same = same[np.minimum(sizes[same], sizes[same + 1]) > turn]
        same = same[(codes[begins[same] + turn] == codes[begins[same + 1] + turn]).all(axis=1)]
        common[same] += 1
    return common


def join_neighbours(depths: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth, parent (-1: none) and one sequence below, for every node of the trie over sorted sequences.

    `depths` are the lengths of the different sequences, `common` what each shares with the next.
    Neighbours are joined in descending order of what they share. Their components then meet in a
    node of that depth, and the unbranched nodes on the way to it are added. Node k is the end of
    sequence k; the others follow, and the last one is the root.
    """
    depth, parent, spelt = depths.tolist(), [-1] * len(depths), list(range(len(depths)))
    leader, top = list(range(len(depths))), list(range(len(depths)))

    def find(k: int) -> int:
        root = k
        while leader[root] != root:
            root = leader[root]
        while leader[k] != root:
            leader[k], k = root, leader[k]
        return root

    def climb(node: int, level: int) -> int:
        while depth[node] > level:
            parent[node] = len(depth)
            depth.append(depth[node] - 1)
            spelt.append(spelt[node])
            parent.append(-1)
            node = parent[node]
        return node

    for edge in np.argsort(-common, kind="stable").tolist():
        left, right, level = find(edge), find(edge + 1), int(common[edge])
        branching = climb(top[left], level)
        parent[climb(top[right], level + 1)] = branching
        leader[right], top[left] = left, branching
    climb(top[find(0)], 0)
    return np.array(depth), np.array(parent), np.array(spelt)
