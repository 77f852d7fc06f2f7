"""Secret scan: fixed patterns, and probabilistic automata inferred from the credentials they mark.

Grammar inference learns the format of each kind of credential. Its labelled values, written as
character classes, form a prefix tree; states whose continuations are statistically alike are merged
(the ALERGIA algorithm) until a small automaton is left. Every other run of key characters is then
scored by how likely the automata make it, and reported if a labelled credential could look like it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import read, spans_text, written

KINDS = ("assign", "access", "hex")
FORMAT = "format"  # kind of the spans that only the automata find
SHORTEST = 12  # characters of a labelled value, and of a candidate
TRAINING_VALUES = 300  # of each kind
CONFIDENCE = 0.01
SLACK = 0.1  # bits a character by which a candidate may fall below the labelled values
RARE = 1e-4
REPLACEMENT = "[SECRET]"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
_CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/=", "-_."]
_CLASS_OF = {ord(c): chr(97 + k) for k, letters in enumerate(_CLASSES) for c in letters}
_CLASS_SIZE = {chr(97 + k): len(letters) for k, letters in enumerate(_CLASSES)}
_SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of secrets by kind and digests of the pattern spans and all spans."""
    documents = read(spark, base_dir, "documents")
    found = documents.select("doc_id", secret_spans(fit_formats(documents), F.col("text")).alias("spans"))
    found = found.withColumn("base", F.expr(f"filter(spans, s -> s.kind <> '{FORMAT}')"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"),
                        spans_text("spans").alias("spans"))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start and kind, not overlapping within a kind."""
    return sorted(((kind, start, end) for kind, start, end, _ in _pattern_values(text)),
                  key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern_values(text: str) -> Iterator[tuple[str, int, int, str]]:
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= SHORTEST:
                yield "assign", *m.span(), m[1]
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", *m.span(), m[0]
    for m in _HEX.finditer(text):
        yield "hex", *m.span(), m[0]


@dataclass
class Automaton:
    """Probabilistic automaton over character classes: for each state its next states, counts and ends."""

    moves: list[dict[str, int]]
    counts: list[dict[str, int]]
    ends: list[int]
    least: float = 0.0

    def score(self, value: str) -> float:
        """Mean log2 probability of a character; moves and ends never seen have a small one."""
        state, total = 0, 0.0
        for letter in value.translate(_CLASS_OF):
            if state < 0:
                total += math.log2(RARE)
                continue
            counts = self.counts[state]
            seen = counts.get(letter, 0)
            weight = seen / (self.ends[state] + sum(counts.values())) if seen else RARE
            total += math.log2(weight / _CLASS_SIZE.get(letter, 1))
            state = self.moves[state].get(letter, -1)
        end = self.ends[state] / (self.ends[state] + sum(self.counts[state].values())) if state >= 0 else 0
        return (total + math.log2(max(end, RARE))) / (len(value) + 1)


def infer_automaton(values: list[str], confidence: float = CONFIDENCE) -> Automaton:
    """Merges states of the values' prefix tree whose ends and moves agree within the Hoeffding bound.

    States are taken in the order of the tree. One that agrees with a state already in the automaton,
    together with all that follows, is merged into it; otherwise it joins the automaton.
    """
    moves: list[dict[str, int]] = [{}]
    counts: list[dict[str, int]] = [{}]
    ends, total = [0], [0]
    for value in values:
        state = 0
        total[0] += 1
        for letter in value.translate(_CLASS_OF):
            counts[state][letter] = counts[state].get(letter, 0) + 1
            if letter not in moves[state]:
                moves[state][letter] = len(moves)
                moves.append({})
                counts.append({})
                ends.append(0)
                total.append(0)
            state = moves[state][letter]
            total[state] += 1
        ends[state] += 1
    margin = math.sqrt(0.5 * math.log(2 / confidence))

    def differ(a: int, n_a: int, b: int, n_b: int) -> bool:
        return abs(a / n_a - b / n_b) > margin * (1 / math.sqrt(n_a) + 1 / math.sqrt(n_b))

    def alike(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if differ(ends[a], total[a], ends[b], total[b]):
                return False
            for letter in counts[a].keys() | counts[b].keys():
                if differ(counts[a].get(letter, 0), total[a], counts[b].get(letter, 0), total[b]):
                    return False
                if letter in moves[a] and letter in moves[b]:
                    pairs.append((moves[a][letter], moves[b][letter]))
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            ends[a] += ends[b]
            total[a] += total[b]
            for letter, count in counts[b].items():
                counts[a][letter] = counts[a].get(letter, 0) + count
                if letter in moves[a]:
                    pairs.append((moves[a][letter], moves[b][letter]))
                else:
                    moves[a][letter] = moves[b][letter]

    settled, waiting = [0], [(0, letter) for letter in sorted(moves[0])]
    while waiting:
        parent, letter = waiting.pop(0)
        state = moves[parent][letter]
        if state in settled:
            continue
        twin = next((s for s in settled if alike(s, state)), None)
        if twin is None:
            settled.append(state)
            waiting += [(state, x) for x in sorted(moves[state])]
        else:
            moves[parent][letter] = twin
            fold(twin, state)
            waiting += [(s, x) for s in settled for x in sorted(moves[s]) if moves[s][x] not in settled and (s, x) not in waiting]
    number = {state: k for k, state in enumerate(settled)}
    automaton = Automaton([{x: number[s] for x, s in moves[state].items()} for state in settled],
                          [counts[state] for state in settled], [ends[state] for state in settled])
    scores = [automaton.score(value) for value in values]
    automaton.least = (float(np.quantile(scores, 0.05)) if scores else 0.0) - SLACK
    return automaton


def fit_formats(documents: DataFrame) -> list[Automaton]:
    """One automaton for each kind, from at most 300 different values that the patterns mark in documents (text)."""
    @F.arrow_udf("array<struct<kind:string,value:string>>")
    def values(text: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "value": value} for kind, _, _, value in _pattern_values(x.as_py() or "")]
                         for x in text], pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())])))

    labelled = written(documents.select(F.inline(values("text"))).distinct())
    samples = [[row["value"] for row in labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value")
                .limit(TRAINING_VALUES).collect()] for kind in KINDS]
    return [infer_automaton(sample) for sample in samples if sample]


def find_secrets(text: str, formats: list[Automaton]) -> list[Span]:
    """Pattern spans and the candidates that fit a learned format, by start and kind."""
    spans = pattern_spans(text)
    found, at, reached = [], 0, 0  # `reached`: end of the pattern spans that start before the candidate's end
    for m in _CANDIDATE.finditer(text):
        value = m[0]
        while at < len(spans) and spans[at][1] < m.end():
            reached, at = max(reached, spans[at][2]), at + 1
        if not (any("0" <= c <= "9" for c in value) and any(c.isalpha() for c in value)):
            continue
        if reached > m.start():
            continue
        if any(automaton.score(value) >= automaton.least for automaton in formats):
            found.append((FORMAT, *m.span()))
    return sorted(spans + found, key=lambda s: (s[1], (*KINDS, FORMAT).index(s[0])))


def secret_spans(formats: list[Automaton], text: Column) -> Column:
    """(kind, start, end) in characters of every secret of a text column; null and empty texts have none."""
    @F.arrow_udf(_SPANS)
    def find(text: pa.Array) -> pa.Array:
        return pa.array([[{"kind": kind, "start": start, "end": end} for kind, start, end in
                          find_secrets(x.as_py() or "", formats)] for x in text],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)


def without_secrets(formats: list[Automaton], text: Column) -> Column:
    """The text with every secret replaced by a mark; null stays null."""
    @F.arrow_udf("string")
    def clean(text: pa.Array) -> pa.Array:
        return pa.array([None if x.as_py() is None else _replaced(x.as_py(), formats) for x in text], pa.string())

    return clean(text)


def _replaced(text: str, formats: list[Automaton]) -> str:
    parts, at = [], 0
    for _, start, end in find_secrets(text, formats):
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]
