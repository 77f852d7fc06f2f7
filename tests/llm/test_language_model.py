"""Scores against a plain Python model; probabilities add up to one."""

import math
from collections import Counter

import pytest

from lienlens.llm import language_model
from lienlens.llm.language_model import fit_language_model, score_texts
from lienlens.llm.shared_arrays import arrow_address
from rules import LOWER, WORD, documents, prose


def plain_model(texts):
    singles, pairs = Counter(), Counter()
    for text in texts:
        tokens = [*WORD.findall((text or "").translate(LOWER)), None]
        singles.update(tokens)
        pairs.update(zip(["<start>", *tokens], tokens))
    before = Counter(w for _, w in pairs)
    contexts = Counter()
    for (v, _), n in pairs.items():
        contexts[v] += n

    def discounts(counts):
        n = [max(1, sum(x == k for x in counts.values())) for k in (1, 2, 3, 4)]
        share = n[0] / (n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * share * n[k] / n[k - 1], 0.05 * k), 0.95 * k) for k in (1, 2, 3)]

    of_pairs, of_words = discounts(pairs), discounts(before)
    spare = sum(of_words[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v, w):
        p = spare / (len(singles) + 1) + (before[w] - of_words[min(before[w], 3)]) / len(pairs)
        if not contexts[v]:
            return p
        p *= sum(of_pairs[min(n, 3)] for (a, _), n in pairs.items() if a == v) / contexts[v]
        return p + (pairs[v, w] - of_pairs[min(pairs[v, w], 3)]) / contexts[v]

    return singles, chance


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_scores_equal_the_plain_model(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(language_model, "SHARD_TEXT_BYTES", shard_bytes)
    texts = [None, "", "The the THE cat", "the cat sat", *(f"the cat {prose(k % 5, 12)} the end" for k in range(20))]
    singles, chance = plain_model(texts)
    assert sum(chance("the", w) for w in [*singles, "unseen"]) == pytest.approx(1)
    model = fit_language_model(documents(spark, texts))
    asked = [*texts, "unseen words the cat", "cat  the\nunseen"]
    for row in score_texts(documents(spark, asked), model).collect():
        tokens = [*WORD.findall((asked[row["doc_id"]] or "").translate(LOWER)), None]
        total = sum(singles.values())
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in singles for t in tokens))
        assert row["base_score"] == pytest.approx(sum(math.log10((singles[t] + 0.5) / (total + 0.5 * (len(singles) + 1))) for t in tokens))
        assert row["score"] == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["<start>", *tokens], tokens)))


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert [r["n_known"] for r in score_texts(documents(spark, ["a b"]), model).collect()] == [0]
    assert score_texts(documents(spark, []), model).collect() == []


def test_addresses_of_shared_storage():
    assert arrow_address("s3a://bucket/models") == "s3://bucket/models"
    assert arrow_address("hdfs://host/models") == "hdfs://host/models" and arrow_address("/models") == "/models"
