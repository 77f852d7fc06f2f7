"""The prefix trie against a plain dictionary of openings; all conversations are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from lienlens.llm import prefix_trie
from lienlens.llm.prefix_trie import join_neighbours, prefix_nodes


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node: tuple) -> tuple[int, int]:
        below = [totals(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(x for x, _ in below) or 1, own + sum(x for _, x in below)

    rows = set()
    for node, ids in members.items():
        ends = ",".join(str(x) for x in sorted(ids) if len(conversations[x]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children.get(node, [])),
                  *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found_nodes(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(conv_id, turn, role, text) for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    ids = spark.createDataFrame([(x,) for x in conversations], "conv_id long")
    return [tuple(row) for row in prefix_nodes(turns, ids).collect()]


def made_up(seed: int, size: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations over few texts, so that openings repeat; a third of them are equal."""
    pick = random.Random(seed)
    turns = [(role, text) for role in ("user", "bot", "") for text in ("", "é", "more words")]
    return {k: turns[:4] if k % 3 == 0 else [pick.choice(turns[:5]) for _ in range(pick.randrange(7))] for k in range(size)}


@pytest.mark.parametrize("task_bytes", [1, 400, 4 << 20])
def test_nodes_equal_a_plain_trie_however_the_keys_are_cut(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(prefix_trie, "TASK_BYTES", task_bytes)
    conversations = made_up(4, 120)
    found = found_nodes(spark, conversations)
    assert len(found) == len(set(found))
    assert set(found) == plain_nodes(conversations)


def test_nested_openings_stay_exact_when_every_key_begins_the_next(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "TASK_BYTES", 200)
    conversations = {k: [("user", "again")] * k for k in range(30)}
    assert set(found_nodes(spark, conversations)) == plain_nodes(conversations)


def test_nulls_count_as_empty_and_null_turns_come_first(spark):
    rows = [(1, None, "user", None), (1, 0, None, "b"), (2, 5, "user", ""), (2, 7, "", "b"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = {(row.depth, row.n_convs) for row in prefix_nodes(turns).collect()}
    assert nodes == {(0, 2), (1, 2), (2, 2)}


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_neighbours_meet_at_the_depth_they_share():
    depth, parent, _ = join_neighbours(np.array([2, 3, 1]), np.array([1, 0]))
    assert depth.tolist() == [2, 3, 1, 1, 2, 0]
    assert parent.tolist() == [3, 4, 5, 5, 3, -1]
