"""Spelling variants: words one edit apart, by composing the vocabulary's acceptor with a one-edit transducer.

The vocabulary is a minimised acceptor, a small automaton that accepts exactly its words. Read through
a transducer that inserts, deletes or replaces one character and then by the same acceptor again, it
accepts exactly the pairs of near words. Words are numbered by their place in the acceptor, so a pair
is two running sums along its path, and all paths advance together in array operations.

The composition is cut by its initial states. Near words share all that stands before their edit and
all that stands after it. Words are grouped by what they would share if the edit fell into a given
stretch, and a group that is too large is cut into one for each half of its stretch. No pair is lost
or found twice, whatever beginning or ending the words have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienlens.llm.tables import written
from lienlens.llm.text_arrays import mix

SHORTEST = 5
LEAST_COUNT = 3
MORE_FREQUENT = 2  # how many times as frequent the usual form is at least
GROUP_WORDS = 20_000
BATCH_WORDS = 40_000

_LETTERS = "[a-zÀ-ÿ]+"
_GROUP = ["shorter", "start", "stop", "shared"]
_NEAR = "word string, n_near long, form_n long, form string"


def text_words(documents: DataFrame) -> DataFrame:
    """doc_id and word of every run of Latin letters in documents (doc_id, text), with A-Z in lower case."""
    low = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(low, F.lit(_LETTERS), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n, n_near, form, form_n and root of every different word in words (word), one row an occurrence.

    Words of fewer than `shortest` characters, or seen fewer than `least_count` times, are left out,
    as are nulls. n_near counts the words that one inserted, deleted or replaced character away. The
    most frequent of them (of equal ones the first by code points) is the word's form if it occurs at
    least twice as often; root is the form at the end of the chain, or the word itself.
    """
    vocabulary = written(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= least_count))
    near = _near_words(vocabulary, shortest).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    usual = F.col("best.less") * -1 >= F.col("n") * MORE_FREQUENT
    forms = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form; each round doubles the steps taken along the chain."""
    steps = written(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if steps.where("next IS NOT NULL").isEmpty():
            return steps.drop("next")
        steps = steps.drop("next")


def _near_words(vocabulary: DataFrame, shortest: int) -> DataFrame:
    """Parts of each word's number of near words and of its most frequent one; groups share no pair.

    `shorter` is the length of the shorter word of a pair, and the first difference of its words lies
    from `start` to before `stop`. All before it and after it is shared.
    """
    length = F.length("word")
    words = vocabulary.withColumn("shorter", F.explode(F.array(length, length - 1))).where(F.col("shorter") >= shortest)
    words = written(_with_shared(words.withColumns({"start": F.lit(0), "stop": F.col("shorter") + 1})))
    groups = None
    while True:
        large = written(words.groupBy(_GROUP).count().where((F.col("count") > GROUP_WORDS) & (F.col("stop") - F.col("start") > 1))
                        .drop("count"))
        fit = words.join(F.broadcast(large), _GROUP, "left_anti")  # large groups: fewer than one for 20,000 words
        groups = fit if groups is None else groups.unionByName(fit)
        if large.isEmpty():
            break
        middle = ((F.col("start") + F.col("stop")) / 2).cast("int")
        halves = F.array(F.struct(F.col("start").alias("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("stop").alias("b")))
        words = words.join(F.broadcast(large), _GROUP, "left_semi").withColumn("half", F.explode(halves))
        words = written(_with_shared(words.withColumns({"start": F.col("half.a"), "stop": F.col("half.b")}).drop("half")))
    order = [*_GROUP, F.length("word"), "word"]
    return groups.repartition(*_GROUP).sortWithinPartitions(*order).select(
        "word", "n", *_GROUP).mapInArrow(_compose_groups, _NEAR)


def _with_shared(words: DataFrame) -> DataFrame:
    """Adds what the words of a group have in common: the characters before `start` and those after `stop`."""
    return words.withColumn("shared", F.expr(
        "concat(left(word, start), ' ', right(word, greatest(0, shorter - stop)))"))


def _compose_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collects whole groups of one stretch, which arrive in order, and composes them together."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in ("word", "n", *_GROUP))):
            if held and (row[2:5] != held[-1][2:5] or (len(held) >= BATCH_WORDS and row[5] != held[-1][5])):
                yield _near_of(held)
                held = []
            held.append(row)
    if held:
        yield _near_of(held)


def _near_of(rows: list[tuple]) -> pa.RecordBatch:
    words, counts = [row[0] for row in rows], np.array([row[1] for row in rows])
    shorter, start, stop = rows[0][2:5]
    shared = [row[5] for row in rows]
    group = np.cumsum([a != b for a, b in zip(shared, [shared[0], *shared])])
    sizes = np.array([len(word) for word in words])
    end = min(stop, shorter)
    sides = []
    for longer in (0, 1):
        at, width = np.flatnonzero(sizes == shorter + longer), end + longer - start
        letters = np.array([words[k][start:end + longer] for k in at], f"U{max(width, 1)}").view(np.uint32)
        sides.append((at, Acceptor(group[at], letters.reshape(len(at), max(width, 1))[:, :width])))
    (short, plain), (long, extended) = sides
    a, b = replaced_pairs(plain)
    c, d = inserted_pairs(plain, extended, append=stop > shorter)
    left, right = np.concatenate([short[a], short[c]]), np.concatenate([short[b], long[d]])
    left, right = np.append(left, right), np.append(right, left)
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[right], -counts[right], left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.diff(left, prepend=-1))
    return pa.RecordBatch.from_arrays([
        pa.array([words[k] for k in left[first]], pa.string()), pa.array(np.diff(np.append(first, len(left)))),
        pa.array(counts[right[first]]), pa.array([words[k] for k in right[first]], pa.string())],
        [x.split()[0] for x in _NEAR.split(", ")])


class Acceptor:
    """Minimised acceptor of words of one length, sorted by group and letters, one initial state a group.

    States with the same continuations are one state. `moves[d]` are the transitions out of the states
    at depth d: sorted keys (state, letter), next states, and how many words come before in that order.
    """

    def __init__(self, groups: np.ndarray, letters: np.ndarray) -> None:
        count, self.length = letters.shape
        new = np.diff(groups, prepend=-1) != 0
        nodes = [np.flatnonzero(new)]
        for column in letters.T:
            new = new | (np.diff(column.astype(np.int64), prepend=-1) != 0)
            nodes.append(np.flatnonzero(new))
        self.moves: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        states = np.zeros(len(nodes[-1]), np.int64)
        for depth in range(self.length - 1, -1, -1):
            parent = np.searchsorted(nodes[depth], nodes[depth + 1], "right") - 1
            keys = states << 32 | letters[nodes[depth + 1], depth]
            marks = mix(keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
            marks = np.add.reduceat(marks, np.searchsorted(parent, np.arange(len(nodes[depth])))) if count else marks
            _, first, above = np.unique(marks, return_index=True, return_inverse=True)
            kept = np.flatnonzero(np.isin(parent, first))
            keys = above[parent[kept]] << 32 | letters[nodes[depth + 1][kept], depth]
            order = np.argsort(keys)
            self.moves.append((keys[order], states[kept][order], (nodes[depth + 1][kept] - nodes[depth][parent[kept]])[order]))
            states = above
        self.moves.reverse()
        self.groups, self.roots, self.first = groups[nodes[0]], states, nodes[0]

    def follow(self, depth: int, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of the states: the place of the state in `states`, and the number of the move."""
        keys = self.moves[depth][0]
        low = np.searchsorted(keys, states << 32)
        many = np.searchsorted(keys, (states + 1) << 32) - low
        at = np.repeat(np.arange(len(states)), many)
        return at, np.arange(len(at)) + np.repeat(low - np.cumsum(many) + many, many)


Pairs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # states of both words, and their numbers so far


def _advance(a: Acceptor, b: Acceptor, depth: int, pairs: Pairs, ahead: int = 0, unlike: np.ndarray | None = None) -> Pairs:
    """Both words read the same letter; the second one is `ahead` letters further. `unlike` are letters not to read."""
    (keys_a, next_a, skip_a), (keys_b, next_b, skip_b) = a.moves[depth], b.moves[depth + ahead]
    at, move = a.follow(depth, pairs[0])
    letter = keys_a[move] & 0xFFFFFFFF
    wanted = pairs[1][at] << 32 | letter
    other = np.minimum(np.searchsorted(keys_b, wanted), max(len(keys_b) - 1, 0))
    same = keys_b[other] == wanted if len(keys_b) else np.zeros(len(wanted), bool)
    if unlike is not None:
        same &= letter != unlike[at]
    at, move, other = at[same], move[same], other[same]
    return next_a[move], next_b[other], pairs[2][at] + skip_a[move], pairs[3][at] + skip_b[other]


def _joined(parts: list[Pairs]) -> Pairs:
    return tuple(np.concatenate(x) for x in zip(*parts))


def replaced_pairs(words: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words that differ in one letter, each pair once."""
    states, first = words.roots, words.first
    pairs: Pairs = (np.zeros(0, np.int64),) * 4
    for depth in range(words.length):
        pairs = _advance(words, words, depth, pairs)
        at, move = words.follow(depth, states)
        _, onward, skip = words.moves[depth]
        states, first = onward[move], first[at] + skip[move]
        later = np.searchsorted(at, at, "right") - np.arange(len(at)) - 1  # sisters that follow
        left = np.repeat(np.arange(len(at)), later)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(later) - later, later)
        pairs = _joined([pairs, (states[left], states[right], first[left], first[right])])
    return pairs[2], pairs[3]


def inserted_pairs(short: Acceptor, long: Acceptor, append: bool) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of which the second has one letter more; `append` allows it after the last one.

    Of a run of equal letters only the last can be the inserted one, so each pair is found once.
    """
    _, a, b = np.intersect1d(short.groups, long.groups, return_indices=True)
    same: Pairs = (short.roots[a], long.roots[b], short.first[a], long.first[b])
    pairs: Pairs = (np.zeros(0, np.int64),) * 4
    for depth in range(short.length + append):
        at, move = long.follow(depth, same[1])
        keys, onward, skip = long.moves[depth]
        new: Pairs = (same[0][at], onward[move], same[2][at], same[3][at] + skip[move])
        if depth == short.length:
            pairs = _joined([pairs, new])
            break
        new = _advance(short, long, depth, new, 1, unlike=keys[move] & 0xFFFFFFFF)
        pairs = _joined([_advance(short, long, depth, pairs, 1), new])
        same = _advance(short, long, depth, same)
    return pairs[2], pairs[3]
