"""Document counts against plain Python, and the verdict on clean and junk texts."""

from collections import Counter

from lienlens.llm.quality_rules import clean_lines
from rules import WORD, documents, prose


def counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for k in range(len(words) - 2):
        if seen[tuple(words[k:k + 3])] > 1:
            covered.update((k, k + 1, k + 2))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_counts(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a", "a b c a b c x", "é # $ é\né # $ é\n\nz", "x\r\nx\r\ny\x0bz",
             prose(1, 400), "\n".join([prose(2, 20)] * 3), "w " * 5000]
    found = {r["doc_id"]: tuple(r)[2:7] + (r["base_failed"],) for r in clean_lines(documents(spark, texts)).collect()}
    assert found == {k: counts(text) for k, text in enumerate(texts)}


def test_verdict(spark):
    clean = "\n".join(f"{prose(k, 30).capitalize()}." for k in range(4))
    texts = [clean, f"{clean}\nSign in | Subscribe to our newsletter", " ".join(f"{w}***" for w in clean.split()),
             " | ".join(clean.split()), " ".join(f"{w}!!" for w in clean.upper().split())]
    rows = sorted(clean_lines(documents(spark, texts)).collect())
    assert [r["kept"] for r in rows] == [True, True, False, False, False]
    assert rows[1]["clean_text"] == clean
