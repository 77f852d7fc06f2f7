"""Spelling variants against all pairs of a small vocabulary; all words are made up for the tests."""

import random
from collections import Counter

import pytest

from lienlens.llm import spelling
from lienlens.llm.spelling import spelling_variants, text_words


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(words: list[str], least: int = 3) -> set[tuple]:
    counts = {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= least}
    near = {word: [x for x in counts if one_edit_apart(word, x)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n, len(near[word]), counts.get(form[word])) for word, n in counts.items()}


@pytest.mark.parametrize("group_words, batch_words", [(3, 10), (40, 100), (20_000, 40_000)])
def test_variants_equal_all_pairs_however_groups_are_cut(spark, monkeypatch, group_words, batch_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    monkeypatch.setattr(spelling, "BATCH_WORDS", batch_words)
    pick = random.Random(9)
    vocabulary = ["".join(pick.choice("abé") for _ in range(pick.randrange(3, 9))) for _ in range(250)]
    vocabulary += ["undermined", "undermine", "underminded", "aaaaa", "aaaaaa", "aaaaaaa", "baaaa", "ÿaaaa"]
    words = [word for word in vocabulary for _ in range(pick.choice([1, 3, 4, 9, 30]))]
    found = spelling_variants(spark.createDataFrame([(x,) for x in words], "word string"))
    rows = [tuple(row) for row in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_variants(words)


def test_words_are_runs_of_latin_letters_with_only_ascii_in_lower_case(spark):
    rows = [(1, "Énorme×Word,two-WORDS 3x\n"), (2, None), (3, "")]
    found = text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(row) for row in found] == [(1, "Énorme×word"), (1, "two"), (1, "words"), (1, "x")]


def test_an_empty_table_has_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
