"""Shares of the mix, shortages, and whole epochs before a prefix."""

from collections import Counter

from lienlens.llm.mixing import mix_documents
from rules import prose


def table(spark, sizes):
    rows = [(1000 * k + i, prose(i, 10), *leaf) for k, (leaf, n) in enumerate(sizes.items()) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")


def words(rows):
    total = Counter()
    for r in rows:
        total[r["domain"], r["lang"], r["source"]] += r["n_tokens"]
    return total


def test_shortage_goes_to_siblings_first(spark):
    docs = table(spark, {("d", "en", "small"): 5, ("d", "en", "big"): 300, ("e", "en", "x"): 300, ("e", None, "y"): 300})
    rows = mix_documents(docs, {("d",): 1.0, ("e",): 1.0}, budget=2000, epochs=2).collect()
    # Domain d gets 1000 words. Its small source has 50, so 100 in two epochs; the other takes the rest.
    assert words(rows) == {("d", "en", "small"): 100, ("d", "en", "big"): 900, ("e", "en", "x"): 500, ("e", None, "y"): 500}
    assert Counter(Counter(r["doc_id"] for r in rows if r["source"] == "small").values()) == {2: 5}


def test_shortage_of_a_whole_domain_goes_to_others_and_zero_weight_leaves_out(spark):
    docs = table(spark, {("d", "en", "a"): 10, ("e", "en", "b"): 100, ("f", "en", "c"): 100})
    rows = mix_documents(docs, {("f",): 0.0}, budget=900, epochs=1).collect()
    assert words(rows) == {("d", "en", "a"): 100, ("e", "en", "b"): 800}
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in mix_documents(docs, {("f",): 0.0}, budget=900, epochs=1).collect()}


def test_zero_weight_inside_a_domain_leaves_the_budget_to_the_others(spark):
    docs = table(spark, {("d", "en", "a"): 1, ("d", "de", "b"): 200, ("e", "en", "c"): 200})
    rows = mix_documents(docs, {("d", "de"): 0.0}, budget=1000, epochs=1).collect()
    assert words(rows) == {("d", "en", "a"): 10, ("e", "en", "c"): 990}
    assert mix_documents(docs, {("d",): 0.0, ("e",): 0.0}, budget=1000).collect() == []


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "d", "en", "s", "x"), (1, "a b", "d", "en", "s", "x"), (None, "c", None, None, None, "x"),
                                  (3, None, "d", "en", "s", "x"), (4, "", "d", "en", "s", "x")],
                                 "doc_id long, text string, domain string, lang string, source string, epoch string")
    rows = mix_documents(docs, {}, epochs=1).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["epoch"]) for r in rows) == [(0, 1, 1), (1, 2, 1), (1, 2, 1)]
    assert mix_documents(docs.limit(0), {}).collect() == []
