"""Document fingerprints: invertible Bloom lookup tables of paragraph digests.

A fingerprint tells which paragraphs two versions of a text do not share, without either text. Every
paragraph is added to three cells of a table, and a cell keeps only a count and two sums. Subtracting
the tables of two versions cancels what they share. A cell with one paragraph left gives its digest
away; taking that paragraph out of its other cells lays the next ones bare, until nothing is left.

A small table holds few differences. A fingerprint therefore has tables of growing size, up to the
first from which all its own paragraphs can be read. The smallest table is tried first and the next
one when it fails; if the last one fails too, both versions are read out whole and compared.
"""

from __future__ import annotations

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lienlens.llm.text_arrays import Chunk, byte_sums, chunks, mix, range_hashes

FIRST_CELLS = 12
GROWTH = 4
HASHES = 3
SENTENCES = 4  # one of so many sentence ends also ends a paragraph

_SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_CELL = np.dtype([("count", "<i4"), ("check", "<u4"), ("total", "<u8")])


class Found(NamedTuple):
    """Digests read out of some tables: the row of each, the digest, and 1 or -1 for the side it is on."""

    rows: np.ndarray
    digests: np.ndarray
    sides: np.ndarray


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column as base64; null counts as an empty text, and equal texts have equal ones."""
    @F.arrow_udf("string")
    def sketch(text: pa.Array) -> pa.Array:
        return text_fingerprints(text)

    return sketch(text)


def text_fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text of an Arrow column."""
    return pa.array([x for chunk in chunks(texts) for x in sketches(*paragraph_digests(chunk), chunk.rows)], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs, from 0 to 1, that the texts of two fingerprints have in common; two empty texts are alike."""
    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(fingerprint_likeness(a, b))

    return compare(a, b)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Struct of `removed` and `added`: sorted digests of the paragraphs that only the first or only the second text has."""
    @F.arrow_udf("struct<removed:array<long>,added:array<long>>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = differences(_tables(a), _tables(b))
        sides = []
        for side in (1, -1):
            rows, digests = found.rows[found.sides == side], found.digests[found.sides == side].view(np.int64)
            order = np.lexsort((digests, rows))
            offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(a)))).astype(np.int32)
            sides.append(pa.ListArray.from_arrays(offsets, digests[order]))
        return pa.StructArray.from_arrays(sides, ["removed", "added"])

    return compare(a, b)


def fingerprint_likeness(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Share of paragraphs that each two fingerprints of two Arrow columns have in common, 1 for two without any."""
    one, other = _tables(a), _tables(b)
    sizes = [np.array([row[0]["count"].sum() // HASHES if row else 0 for row in tables], np.int64) for tables in (one, other)]
    found = differences(one, other)
    both = sizes[0] - np.bincount(found.rows[found.sides > 0], minlength=len(a))
    total = sizes[0] + sizes[1]
    return np.where(total == 0, 1.0, 2 * both / np.maximum(total, 1))


def paragraph_digests(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(document, digest) of the different paragraphs of each document.

    A paragraph ends with its line. Long lines are also cut at a quarter of their sentence ends, chosen
    by the letters before them, so that a change touches only the paragraph it is in.
    """
    data, offsets = chunk.data, chunk.offsets
    sentence = np.flatnonzero(np.isin(data[:-1], list(b".!?")) & (data[1:] == 32)) if len(data) else np.zeros(0, np.int64)
    begin = offsets[np.searchsorted(offsets, sentence, "right") - 1]
    sentence = sentence[sentence - begin >= 3]
    letters = sum(data[sentence - k].astype(np.int64) * 31**k for k in (1, 2, 3))
    sentence = sentence[letters // 7 % SENTENCES == 0]
    lines = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], lines + 1, sentence + 2])
    ends = np.concatenate([offsets[1:], lines, sentence + 1])
    starts, ends = np.sort(starts), np.sort(ends)
    filled = ends > starts
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(offsets, starts, "right") - 1
    digests = range_hashes(byte_sums(data), starts, ends)
    order = np.lexsort((digests, owners))
    owners, digests = owners[order], digests[order]
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (digests[1:] != digests[:-1])
    return owners[new], digests[new]


def sketches(owners: np.ndarray, digests: np.ndarray, rows: int) -> list[str]:
    """Fingerprints of `rows` documents with these paragraph digests."""
    result, cells = [b""] * rows, FIRST_CELLS
    while len(owners):
        active, at = np.unique(owners, return_inverse=True)
        table = np.zeros((len(active), cells), _CELL)
        _add(table, at, digests, np.ones(len(at), np.int32))
        for row, owner in enumerate(active.tolist()):
            result[owner] += b"".join(table[row][name].tobytes() for name in _CELL.names)
        failed = peel(table)[1]
        owners, digests, cells = owners[failed[at]], digests[failed[at]], cells * GROWTH
    return [base64.b64encode(x).decode() for x in result]


def _places(digests: np.ndarray, cells: int) -> np.ndarray:
    """Three cells for each digest, each in a third of the table of its own."""
    third = np.uint64(cells // HASHES)
    return (mix(digests[:, None] ^ _SALTS) >> np.uint64(20)).astype(np.uint64) % third + third * np.arange(HASHES, dtype=np.uint64)


def _checks(digests: np.ndarray) -> np.ndarray:
    return (mix(digests ^ np.uint64(0xA5A5_5A5A_0F0F_F0F0)) >> np.uint64(32)).astype(np.uint32)


def _add(table: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
    at = (rows[:, None] * table.shape[1] + _places(digests, table.shape[1]).astype(np.int64)).ravel()
    flat = table.reshape(-1)
    for name, values in (("count", signs.astype(np.int32)), ("check", _checks(digests) * signs.astype(np.uint32)),
                         ("total", digests * signs.astype(np.int64).view(np.uint64))):
        column = np.ascontiguousarray(flat[name])
        np.add.at(column, at, np.repeat(values, HASHES))
        flat[name] = column


def peel(table: np.ndarray) -> tuple[Found, np.ndarray]:
    """All digests that can be read out of tables of one size (one a row), and which rows failed."""
    table, found = table.copy(), []
    while True:
        sign = np.where(np.abs(table["count"]) == 1, table["count"], 0)
        rows, cells = np.nonzero(sign)
        sign = sign[rows, cells]
        digests = table["total"][rows, cells] * sign.astype(np.int64).view(np.uint64)
        pure = _checks(digests) == table["check"][rows, cells] * sign.astype(np.uint32)
        rows, digests, sign = rows[pure], digests[pure], sign[pure]
        order = np.lexsort((digests, rows))
        rows, digests, sign = rows[order], digests[order], sign[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
        if not len(rows):
            break
        found.append((rows[new], digests[new], sign[new]))
        _add(table, rows[new], digests[new], -sign[new])
    failed = ((table["count"] != 0) | (table["total"] != 0)).any(axis=1)
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
    return Found(*(np.concatenate(x) for x in zip(none, *found))), failed


def _tables(column: pa.Array) -> list[list[np.ndarray]]:
    """The tables of each fingerprint, smallest first; empty and null ones have none."""
    rows = []
    for value in column.to_pylist():
        cells, at, size, tables = base64.b64decode(value or ""), 0, FIRST_CELLS, []
        while at < len(cells):
            table = np.empty(size, _CELL)
            for name in _CELL.names:  # column by column, so that stored fingerprints compress
                table[name] = np.frombuffer(cells, _CELL[name], size, at)
                at += size * _CELL[name].itemsize
            tables.append(table)
            size *= GROWTH
        rows.append(tables)
    return rows


def differences(a: list[list[np.ndarray]], b: list[list[np.ndarray]]) -> Found:
    """Digests on one side only for each pair of fingerprints: 1 for the first, -1 for the second."""
    left, level, found = np.arange(len(a)), 0, []
    while len(left):
        whole = np.array([min(len(a[k]), len(b[k])) <= level for k in left.tolist()])
        if whole.any():
            found.append(_compared(a, b, left[whole]))
            left = left[~whole]
        if len(left):
            one, other = (np.stack([side[k][level] for k in left.tolist()]) for side in (a, b))
            table = np.zeros_like(one)
            for name in _CELL.names:
                table[name] = one[name] - other[name]
            some, failed = peel(table)
            solved = ~failed[some.rows]
            found.append(Found(left[some.rows[solved]], some.digests[solved], some.sides[solved]))
            left = left[failed]
        level += 1
    none = Found(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
    return Found(*(np.concatenate(x) for x in zip(none, *found)))


def _compared(a: list[list[np.ndarray]], b: list[list[np.ndarray]], pairs: np.ndarray) -> Found:
    """As `differences`, from all paragraphs of both sides, each read out of the last table of its fingerprint."""
    rows, digests, sides = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for side, tables in ((1, a), (-1, b)):
        sizes = np.array([len(tables[k][-1]) if tables[k] else 0 for k in pairs.tolist()])
        for size in np.unique(sizes[sizes > 0]).tolist():
            at = pairs[sizes == size]
            all_own = peel(np.stack([tables[k][-1] for k in at.tolist()]))[0]
            rows.append(at[all_own.rows])
            digests.append(all_own.digests)
            sides.append(np.full(len(all_own.rows), side, np.int32))
    rows, digests, sides = (np.concatenate(x) for x in (rows, digests, sides))
    order = np.lexsort((digests, rows))
    rows, digests, sides = rows[order], digests[order], sides[order]
    twin = np.zeros(len(rows), bool)
    twin[1:] = (rows[1:] == rows[:-1]) & (digests[1:] == digests[:-1])
    twin[:-1] |= twin[1:]
    return Found(rows[~twin], digests[~twin], sides[~twin])
