"""Personal data: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers that are written as
they should be. The random field scores whole spans (their shape, digits, checksum and surroundings)
and chooses boundaries and types of all spans of a stretch together. It learns from stretches that
the patterns have marked, so it also knows spans that look like them without fitting a pattern.

A span holds a digit or an @ in each of its space-separated parts. A text therefore falls apart into
stretches of such parts that can be solved one by one, and plain prose is never touched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lienlens.llm.tables import read, spans_text, written
from lienlens.llm.text_arrays import chunks

KINDS = ("email", "ip", "card", "phone")
MOST_ATOMS = 16
MOST_KNOWN = 100_000  # scores of segments kept at a time, while a stretch is solved
TRAINING_STRETCHES = 80  # of each kind, and without personal data
TRAINING_LENGTH = 80
PASSES = 12
PENALTY = 0.02
MARGIN = 2.0  # log-odds by which a span must beat plain text

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_ATOM = re.compile(r"[0-9]+|[A-Za-z\u0080-\U0010FFFF]+|.", re.S)
_SPANS = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[str, int, int]


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of spans by kind and digests of the pattern spans and all spans."""
    documents = read(spark, base_dir, "documents")
    found = documents.select("doc_id", personal_spans(fit_span_model(documents), F.col("text")).alias("found"))
    counts = [F.expr(f"size(filter(found.base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text("found.base"), 256).alias("base_sha256"),
                        spans_text("found.spans").alias("spans"))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start; leftmost first and not overlapping within a kind.

    Every pattern is searched in linear time, however long a run of digits or letters is.
    """
    spans: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(("email", start, domain.end()))
        last = domain.end() if domain else at + 1
        at = text.find("@", last)
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if _is_ip(m.group())]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if _is_card(m.group())]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return spans


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(part == "" or (part.isdigit() and len(part) <= 3 and int(part) <= 255) for part in parts)


def _is_card(text: str) -> bool:
    digits = [int(c) for c in text[:64] if "0" <= c <= "9"]
    if not 13 <= len(digits) <= 19 or len(text) > 64:
        return False
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def stretches(text: str) -> Iterator[tuple[int, str]]:
    """(start, text) of each run of space-separated parts that all hold a digit or an @."""
    end = 0
    start = -1
    mark = _MARK.search(text)
    while mark:
        low = mark.start()
        while low > end and not text[low - 1].isspace():
            low -= 1
        if start < 0 or low - end != 1 or text[end] != " ":
            if start >= 0:
                yield start, text[start:end]
            start = low
        space = _SPACE.search(text, mark.end())
        end = space.start() if space else len(text)
        mark = _MARK.search(text, end)
    if start >= 0:
        yield start, text[start:end]


@dataclass
class SpanModel:
    """Weights of span features by kind (column 0: plain text), and of neighbouring kinds."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def best_spans(self, text: str) -> list[Span]:
        """The most likely spans of a stretch; kinds and boundaries are chosen together.

        Segments are built and scored for some ends at a time, so a long stretch needs memory only for the
        way back: two small numbers for each atom and kind.
        """
        places, digits, classes = _atoms(text)
        size, kinds = len(classes), len(KINDS) + 1
        best = np.full((size + 1, kinds), -np.inf)
        best[0, 0] = 0
        lengths, before = np.zeros((size + 1, kinds), np.int8), np.zeros((size + 1, kinds), np.int8)
        known: dict[tuple, np.ndarray] = {}
        columns = np.arange(kinds)
        for end in range(1, size + 1):
            starts, scores = [], []
            for start in _starts(classes, end):
                key = _feature_key(text[places[start]:places[end]], digits[end] - digits[start], classes, start, end)
                if key not in known:
                    if len(known) >= MOST_KNOWN:
                        known.clear()
                    known[key] = self.weights[[self.features.get(name, -1) for name in _feature_names(*key)]].sum(axis=0)
                    known[key][1:] -= MARGIN
                    if end > start + 1:
                        known[key][0] = -np.inf
                starts.append(start)
                scores.append(known[key])
            total = best[starts][:, :, None] + self.steps
            came = total.argmax(1)
            total = total.max(1) + np.array(scores)
            winner = total.argmax(0)
            best[end] = total[winner, columns]
            lengths[end] = end - np.array(starts)[winner]
            before[end] = came[winner, columns]
        spans: list[Span] = []
        at, kind = size, int(best[size].argmax())
        while at:
            start, kind_before = at - int(lengths[at, kind]), int(before[at, kind])
            if kind:
                spans.append((KINDS[kind - 1], places[start], places[at]))
            at, kind = start, kind_before
        return spans[::-1]


@dataclass
class _Lattice:
    """All segments of a stretch: first atom, atom after the last, and feature numbers (-1: none)."""

    places: list[int]
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    plain: np.ndarray
    ending: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.places) - 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = weights[self.features].sum(axis=1)
        scores[~self.plain, 0] = -np.inf
        return scores


def _atoms(text: str) -> tuple[list[int], list[int], str]:
    """Start of each atom and the end of the last; digits before each of these places; a class letter for each atom."""
    places, digits, classes = [0], [0], []
    for atom in _ATOM.findall(text):
        places.append(places[-1] + len(atom))
        classes.append("9" if atom[0].isdigit() else "a" if atom[0].isalpha() else atom)
        digits.append(digits[-1] + sum(map(str.isdigit, atom)))
    return places, digits, "".join(classes)


def _starts(classes: str, end: int) -> list[int]:
    """First atoms of the segments before `end`: single atoms, and runs that could be personal data."""
    starts, marked = [end - 1], classes[end - 1] in "9@"
    if classes[end - 1] in "9a":
        for start in range(end - 2, max(end - MOST_ATOMS, 0) - 1, -1):
            marked = marked or classes[start] in "9@"
            if marked and classes[start] in "9a+(":
                starts.append(start)
    return starts[::-1]


def _lattice(text: str, features: dict[str, int]) -> _Lattice:
    """All segments of a short stretch; new features get the next numbers."""
    places, digits, classes = _atoms(text)
    segments = []
    for end in range(1, len(places)):
        for start in _starts(classes, end):
            key = _feature_key(text[places[start]:places[end]], digits[end] - digits[start], classes, start, end)
            segments.append((start, end, [features.setdefault(name, len(features)) for name in _feature_names(*key)]))
    segments.sort(key=lambda s: s[:2])
    ending = [[] for _ in places]
    for number, (_, end, _) in enumerate(segments):
        ending[end].append(number)
    starts, ends = np.array([s[0] for s in segments]), np.array([s[1] for s in segments])
    return _Lattice(places, starts, ends, np.array([s[2] for s in segments]), ends == starts + 1,
                    [np.array(x, int) for x in ending])


def _feature_key(span: str, digits: int, classes: str, start: int, end: int) -> tuple:
    """What the features of a segment depend on; segments with equal keys have equal scores."""
    shape = classes[start:end]
    return (shape, end - start, min(digits, 20), classes[start - 1] if start else " ", classes[end] if end < len(classes) else " ",
            12 < digits < 20 and _is_card(span), shape == "9.9.9.9" and _is_ip(span))


def _feature_names(shape: str, atoms: int, digits: int, left: str, right: str, card: bool, address: bool) -> list[str]:
    return [f"shape {shape}", f"digits {digits}", f"atoms {atoms}", f"left {left}", f"right {right}",
            f"first {shape[0]}", f"last {shape[-1]}", f"checksum {card}", f"address {address}",
            f"host {'@' in shape and '.' in shape[shape.find('@'):]}", f"plus {shape[0] == '+'} {8 < digits < 16}"]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Learns from at most 80 stretches of each kind, and 80 without personal data, marked by the patterns."""
    @F.arrow_udf("array<string>")
    def short_stretches(text: pa.Array) -> pa.Array:
        return pa.array([[part for _, part in stretches(x) if len(part) <= TRAINING_LENGTH] for x in _marked(text)],
                        pa.list_(pa.string()))

    @F.arrow_udf("string")
    def kind(part: pa.Array) -> pa.Array:
        return pa.array([next((k for k, _, _ in pattern_spans(x.as_py())), "none") for x in part], pa.string())

    parts = documents.select(F.explode(short_stretches("text")).alias("part"))
    parts = written(parts.select("part", kind("part").alias("kind")).distinct())
    sample: list[str] = []
    for name in (*KINDS, "none"):
        rows = parts.where(F.col("kind") == name).orderBy(F.xxhash64("part"), "part").limit(TRAINING_STRETCHES)
        sample += [row["part"] for row in rows.collect()]
    return train_spans([(text, pattern_spans(text)) for text in sample])


def train_spans(examples: list[tuple[str, list[Span]]]) -> SpanModel:
    """Maximum likelihood by stochastic gradient steps; forward and backward sums over all segmentations."""
    features: dict[str, int] = {}
    lattices = [(_lattice(text, features), spans) for text, spans in examples]
    weights = np.zeros((len(features) + 1, len(KINDS) + 1))
    steps = np.zeros((len(KINDS) + 1, len(KINDS) + 1))
    sizes, step_sizes = np.full_like(weights, 1e-2), np.full_like(steps, 1e-2)
    order = np.random.default_rng(5)
    for _ in range(PASSES):
        for k in order.permutation(len(lattices)):
            lattice, spans = lattices[k]
            truth = _true_segments(lattice, spans)
            slope, step_slope = _expected(lattice, weights, steps)
            before = 0
            for segment, kind in truth:
                slope[segment, kind] -= 1
                step_slope[before, kind] -= 1
                before = kind
            rows = lattice.features.ravel()
            change = np.zeros_like(weights)
            np.add.at(change, rows, np.repeat(slope, lattice.features.shape[1], axis=0))
            change += PENALTY * weights * (change != 0)
            sizes += change**2
            step_sizes += step_slope**2
            weights -= 0.3 * change / np.sqrt(sizes)
            steps -= 0.3 * step_slope / np.sqrt(step_sizes)
            weights[-1] = 0
    return SpanModel(features, weights, steps)


def _true_segments(lattice: _Lattice, spans: list[Span]) -> list[tuple[int, int]]:
    """(segment, kind) in order; where patterns overlap, the first kind holds."""
    segment_at = {(s, e): k for k, (s, e) in enumerate(zip(lattice.starts.tolist(), lattice.ends.tolist()))}
    atom_at = {place: k for k, place in enumerate(lattice.places)}
    marked = {atom_at[s]: (atom_at[e], KINDS.index(kind) + 1) for kind, s, e in reversed(spans)
              if s in atom_at and e in atom_at and (atom_at[s], atom_at[e]) in segment_at}
    result, at = [], 0
    while at < lattice.size:
        end, kind = marked.get(at, (at + 1, 0))
        result.append((segment_at[at, end], kind))
        at = end
    return result


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis, keepdims=True), -1e300)
    return np.log(np.exp(values - top).sum(axis=axis) + 1e-300) + top.squeeze(axis)


def _expected(lattice: _Lattice, weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each segment and kind, and expected number of each pair of neighbouring kinds."""
    scores, size = lattice.scores(weights), lattice.size
    forward = np.full((size + 1, len(steps)), -np.inf)
    forward[0, 0] = 0
    arrive = np.full_like(scores, -np.inf)
    for end in range(1, size + 1):
        segments = lattice.ending[end]
        arrive[segments] = _log_sum(forward[lattice.starts[segments]][:, :, None] + steps, 1) + scores[segments]
        forward[end] = _log_sum(arrive[segments], 0)
    backward = np.full((size + 1, len(steps)), -np.inf)
    backward[size] = 0
    by_start = np.argsort(lattice.starts, kind="stable")
    bounds = np.searchsorted(lattice.starts[by_start], np.arange(size + 1))
    for start in range(size - 1, -1, -1):
        segments = by_start[bounds[start]:bounds[start + 1]]
        onward = _log_sum(scores[segments] + backward[lattice.ends[segments]], 0)
        backward[start] = _log_sum(steps + onward, 1)
    total = _log_sum(forward[size], 0)
    chances = np.exp(arrive + backward[lattice.ends] - total)
    onward = scores + backward[lattice.ends]
    pairs = np.exp(forward[lattice.starts][:, :, None] + steps + onward[:, None, :] - total).sum(axis=0)
    return chances, pairs


def _marked(text: pa.Array) -> Iterator[str]:
    """The texts with a digit or an @; the others, which cannot hold personal data, as empty texts."""
    marks = np.zeros(256, np.int64)
    marks[list(b"0123456789@")] = 1
    for chunk in chunks(text):
        sums = np.append(0, np.cumsum(marks[chunk.data]))
        for row in range(chunk.rows):
            low, high = chunk.offsets[row], chunk.offsets[row + 1]
            yield chunk.data[low:high].tobytes().decode("utf-8", "replace") if sums[high] > sums[low] else ""


def personal_spans(model: SpanModel, text: Column) -> Column:
    """Struct of `base`, the pattern spans, and `spans`, these and the spans that the model adds.

    Spans are (kind, start, end) in characters, by kind and start. Null and empty texts have none.
    The model's spans never touch a pattern's.
    """
    @F.arrow_udf(f"struct<base:{_SPANS},spans:{_SPANS}>")
    def find(text: pa.Array) -> pa.Array:
        found = []
        for value in _marked(text):
            base = pattern_spans(value)
            more = [(kind, at + low, at + high) for at, part in stretches(value)
                    for kind, low, high in (model.best_spans(part) if not _covered(at, part, base) else ())]
            more = [s for s in more if not any(s[1] < b[2] and b[1] < s[2] for b in base)]
            found.append({"base": _rows(base), "spans": _rows(sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1])))})
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(found, pa.struct([("base", kind), ("spans", kind)]))

    return find(text)


def _covered(start: int, part: str, spans: list[Span]) -> bool:
    """Whether one pattern span already takes up the whole stretch."""
    return any(low <= start and high >= start + len(part) for _, low, high in spans)


def _rows(spans: list[Span]) -> list[dict]:
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]
