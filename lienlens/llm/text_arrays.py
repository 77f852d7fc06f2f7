"""Whole texts as numpy arrays: words, word hashes and word sequences of many documents at once.

A text column arrives in a Python worker as one Arrow byte buffer. The functions here cut that
buffer into words and hash them with array operations, so no word becomes a Python object. Texts
are never cut: a chunk holds whole documents and grows when one document is longer than the chunk.
Separators and the lower-cased letters are ASCII, so byte positions are safe in UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 14

WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = frozenset([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_KEYS = np.random.default_rng(20_240_607).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEPS = np.random.default_rng(77).integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Chunk:
    """Some whole documents of a batch: rows first .. first + len(offsets) - 1 of it."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a chunk in text order; bounds[i]:bounds[i + 1] are those of its i-th document."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def documents(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole documents of a text column, about `size` bytes and at most CHUNK_ROWS at a time; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, len(column))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes, so that any part of them can serve as a key."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums of a polynomial in the bytes; two of them give the hash of any byte range."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[data] * powers[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges; equal bytes give equal hashes wherever they stand."""
    _, inverse = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(chunk: Chunk, separators: frozenset[int] = WHITE_SPACE) -> Words:
    """The lower-cased (A-Z) words between separators, hashed."""
    data = lower_case(chunk.data)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets),
                 range_hashes(byte_sums(data), starts, ends))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` words from each word on; the last length - 1 words have none."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for step in range(length):
        total += hashes[step:step + count] * _STEPS[step]
    return mix(total + np.uint64(length))


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every word sequence inside one document.

    A document of fewer words gives its whole word sequence as the only one, and a document
    without words gives none. Repeats stay in.
    """
    documents = found.documents()
    hashes = sequence_hashes(found.hashes, length)
    whole = documents[:len(hashes)] == documents[length - 1:] if len(hashes) else np.zeros(0, bool)
    owners, values = [documents[:len(hashes)][whole]], [hashes[whole]]
    counts = found.counts
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            first = found.bounds[:-1][short]
            total = np.zeros(len(short), np.uint64)
            for step in range(size):
                total += found.hashes[first + step] * _STEPS[step]
            owners.append(short)
            values.append(mix(total + np.uint64(size)))
    return np.concatenate(owners), np.concatenate(values)
