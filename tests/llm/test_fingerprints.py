"""Fingerprints: an exact round trip of the paragraphs that two versions do not share. All texts are made up."""

import random

import numpy as np
import pyarrow as pa

from lienlens.llm.fingerprints import changed_paragraphs, fingerprint, likeness, paragraph_digests
from lienlens.llm.text_arrays import chunks

PICK = random.Random(3)
LINES = ["".join(PICK.choice("abcdefgh ") for _ in range(30)) for _ in range(900)]
VERSIONS = [
    ("\n".join(LINES[:60]), "\n".join(LINES[:59] + ["changed"])),
    ("\n".join(LINES[:60]), "\n".join(LINES[100:180])),
    ("\n".join(LINES), "\n".join(LINES[3:])),
    ("\n".join(LINES), "one line"),
    ("\n".join(LINES[:5]), "\n".join(reversed(LINES[:5]))),
    ("twice\ntwice\nonce", "once\ntwice"),
    ("", None), (None, "something"), ("é", "é"),
]


def digests(text: str | None) -> set[int]:
    return {int(x) for chunk in chunks(pa.array([text], pa.string())) for x in paragraph_digests(chunk)[1].view(np.int64)}


def test_differences_and_likeness_equal_those_of_the_whole_paragraph_sets(spark):
    rows = [(k, a, b) for k, (a, b) in enumerate(VERSIONS)]
    frame = spark.createDataFrame(rows, "k int, a string, b string").select("k", fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    found = frame.select("k", changed_paragraphs("a", "b").alias("changed"), likeness("a", "b").alias("likeness")).collect()
    for row in found:
        a, b = (digests(text) for text in VERSIONS[row.k])
        assert set(row.changed.removed) == a - b and set(row.changed.added) == b - a
        assert row.likeness == (2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0)


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark):
    text = "First. Second one! Third? " * 40 + "\nlast"
    rows = [(k, text if k % 3 else f"x{k}. y") for k in range(50)]
    found = spark.createDataFrame(rows, "k int, text string").select("k", fingerprint("text").alias("f")).collect()
    assert len({row.f for row in found if row.k % 3}) == 1
    assert len({row.f for row in found}) == 18


def test_an_edit_leaves_the_other_paragraphs_of_a_long_line():
    text = " ".join(f"Sentence number {k} ends here with {PICK.random()}." for k in range(200))
    assert len(digests(text)) > 20
    assert len(digests(text) & digests(text[:len(text) // 2] + "something else")) >= len(digests(text)) // 3
