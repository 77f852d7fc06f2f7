"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from lienlens.llm import similarity_join
from lienlens.llm.components import connected_components
from lienlens.llm.similarity_join import similar_documents
from rules import LOWER, WORD, documents, prose


def shingle_set(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("fragment_bytes", [1 << 20, 3_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, fragment_bytes):
    monkeypatch.setattr(similarity_join, "FRAGMENT_TEXT_BYTES", fragment_bytes)
    pick = random.Random(4)
    texts = [None, "", "  \n", "one", "ONE", "one two three", "one  two\tthree", "é è", "É è"]
    passage = prose(99, 60)
    for seed in range(12):
        base = prose(seed, pick.choice([6, 12, 40, 150])).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(f"{passage} {prose(seed + 500, pick.choice([3, 30, 90]))}")
    rows = [(3 * k + 1, text) for k, text in enumerate(texts)]
    pick.shuffle(rows)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents(spark, rows)).collect()}
    assert found == brute_force(rows)


def test_odd_rows(spark):
    text = prose(1, 30)
    table = documents(spark, [(1, text), (1, text), (2, text), (None, text)]).withColumnRenamed("lang", "component_id")
    assert sorted(map(tuple, similar_documents(table).collect())) == [(1, 26, 1), (2, 26, 1)]
    assert similar_documents(documents(spark, [])).collect() == []


def test_components_of_a_chain_and_an_empty_table(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 40), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{k: 0 for k in range(31)}, 40: 40, 50: 40}
    assert connected_components(links.limit(0)).collect() == []


def test_only_sets_named_by_a_pair_are_moved(spark):
    sets = spark.createDataFrame([(k, 5, 0, [1, 2, 3, 4, 5 + k // 3]) for k in range(9)],
                                 "doc_id long, n int, part int, tokens array<long>")
    pairs = spark.createDataFrame([(0, 1), (2, 3)], "a long, b long")
    links = similarity_join._similar_pairs(pairs, sets, 80)
    assert "LeftSemi" in links._jdf.queryExecution().executedPlan().toString()
    assert links.collect() == [(0, 1)]
