"""Benchmark overlap against a window search in plain Python."""

import pytest

from lienlens.llm import decontamination
from lienlens.llm.decontamination import benchmark_overlap
from rules import ALPHANUMERIC, LOWER, documents, prose


def brute_force(rows, items):
    windows = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1) if size and item is not None else ():
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    result = {}
    for doc_id, text in rows:
        words, hit, found = ALPHANUMERIC.findall((text or "").translate(LOWER)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        result[doc_id] = (len(words), len(hit), sorted(found))
    return result


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_hits_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [(k, prose(k, 25)) for k in range(8)] + [(8, "Short item"), (9, "lone"), (10, ""), (11, None), (12, prose(0, 25)),
                                                     (None, prose(70, 20))]
    rows = [(0, None), (1, ""), (2, prose(0, 25)), (3, prose(0, 25).upper().replace(" ", "--")), (4, "a short, item b lone"),
            (5, f"{prose(30, 9)} {' '.join(prose(1, 25).split()[5:14])} x"), (6, f"x {' '.join(prose(1, 25).split()[5:17])} y"),
            (7, f"{prose(2, 25)} {prose(2, 25)} {prose(3, 25)}"), (8, "short"), (9, "item")]
    found = benchmark_overlap(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == brute_force(rows, items)


def test_empty_benchmark_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    found = benchmark_overlap(documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]), none).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_hit"]) for r in found) == [(0, 1, 0), (1, 2, 0)]
    assert benchmark_overlap(documents(spark, []), none).collect() == []
