"""Plain Python versions of the word rules, for comparison."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    """A documents table with ids from 0; a given (id, text) keeps its id."""
    rows = [(x if isinstance(x, tuple) else (k, x)) for k, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], TEXT_SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up prose: the same for the same seed."""
    import random

    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeilmnorstu") for _ in range(pick.randint(2, 7))) for _ in range(words))
