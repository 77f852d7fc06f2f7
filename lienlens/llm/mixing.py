"""Mixing sources to target weights, down a tree of domains, languages and sources.

The token budget flows from the root to the leaves in proportion to the weights. A node never gets
more than its documents give in the allowed epochs; what it cannot take goes to its siblings, and
only what all of them cannot take stays with the level above. Each leaf then repeats its documents in
whole epochs and fills the rest with a prefix of a seeded order.

Only totals by leaf, and by slice of a leaf's order, are ever brought together. They give each leaf a
threshold in its order, so choosing documents is a filter and no text is shuffled, however large a leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lienlens.llm.tables import read, written

LEVELS = ("domain", "lang", "source")
# Shares of the training mix by node; siblings that are not named weigh 1.
WEIGHTS = {("article",): 6.0, ("note",): 1.0, ("long read",): 3.0,
           **{(form, "en"): 3.0 for form in ("article", "note", "long read")}}
EPOCHS = 4
SEED = 17
SLICE_BITS = 12
MOST_BROADCAST_LEAVES = 200_000


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of all documents, as ids with their leaf, tokens and epoch."""
    return mix_documents(with_domain(read(spark, base_dir, "documents"))).select(
        "doc_id", *LEVELS, "n_tokens", "epoch")


def with_domain(documents: DataFrame) -> DataFrame:
    """Adds `domain`, the form of a text by its length: note, article or long read."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return documents.withColumn("domain", F.when(length < 500, "note").when(length < 8000, "article")
                                .otherwise("long read"))


def mix_documents(documents: DataFrame, weights: Mapping[tuple, float] = WEIGHTS, levels: Sequence[str] = LEVELS,
                  budget: int | None = None, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """The chosen documents (doc_id, text and the level columns), one row for each epoch.

    `weights` gives the share of a node among its siblings by its path of level values; others weigh
    1, and a weight of 0 leaves a node out. `budget` is in words and defaults to those of all
    documents. Adds n_tokens and epoch (from 1), in place of columns of these names. Null level
    values form a node of their own. Texts without words are never chosen. Rows with equal doc_id,
    or without one, stand at one place of the order and are chosen together.
    """
    paths = [f"_path{k}" for k in range(len(levels))]
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = documents.withColumns({
        "n_tokens": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), "_place": place,
        **{path: F.coalesce(F.concat(F.lit("="), F.col(level).cast("string")), F.lit("-"))
           for path, level in zip(paths, levels)}}).where("n_tokens > 0")
    sizes = written(rows.select("n_tokens", "_place", *paths))
    leaves = _budgets(sizes.groupBy(*paths).agg(F.sum("n_tokens").alias("tokens")), paths, weights, budget, epochs)
    leaves = written(_thresholds(sizes, leaves, paths))
    if leaves.count() <= MOST_BROADCAST_LEAVES:
        leaves = F.broadcast(leaves)
    copies = F.col("_whole") + F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False)).cast("int")
    chosen = rows.join(leaves, paths).withColumn("_copies", copies).where("_copies > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop(
        "_place", "_copies", "_whole", "_last", *paths)


def _budgets(leaves: DataFrame, paths: list[str], weights: Mapping[tuple, float], budget: int | None,
             epochs: int) -> DataFrame:
    """Adds the budget of each leaf, level by level from the root.

    Leaves below a weight of 0 are left out first, so that no node counts on room that it may not use.
    """
    used = F.lit(True)
    for depth in range(1, len(paths) + 1):
        used &= _weight(paths[:depth], weights) > 0
    leaves = leaves.withColumn("room", F.col("tokens") * epochs)
    total = F.sum("tokens") if budget is None else F.lit(budget)
    given = leaves.agg(F.least(total, F.sum(F.when(used, F.col("room")))).cast("double").alias("budget"))
    leaves = leaves.where(used)
    for depth in range(1, len(paths) + 1):
        node, parent = paths[:depth], paths[:depth - 1]
        rooms = leaves.groupBy(*node).agg(F.sum("room").cast("double").alias("room"))
        rooms = rooms.withColumn("weight", _weight(node, weights))
        given = (rooms.join(given, parent) if parent else rooms.join(F.broadcast(given))).withColumn(
            "budget", _shares(parent)).select(*node, "budget")
    return leaves.join(given, paths)


def _weight(node: list[str], weights: Mapping[tuple, float]) -> Column:
    value = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(node):
            value = F.when(F.array(*node) == F.array(*[F.lit("-" if x is None else f"={x}") for x in path]),
                           float(weight)).otherwise(value)
    return value


def _shares(parent: list[str]) -> Column:
    """Splits the parent's budget by weight among siblings that have limited room.

    In the order of room for each unit of weight, the full ones come first; the others share what
    these leave.
    """
    siblings = Window.partitionBy(*(parent or [F.lit(0)]))
    ordered = siblings.orderBy(F.col("room") / F.col("weight"), F.col("weight"))
    before = F.coalesce(F.sum("room").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    unit = F.greatest(F.lit(0.0), (F.col("budget") - before) / after)
    return F.least(F.col("room"), F.col("weight") * _greatest_open(unit, siblings))


def _greatest_open(unit: Column, siblings) -> Column:
    return F.max(F.when(F.col("room") > unit * F.col("weight"), unit)).over(siblings)


def _thresholds(sizes: DataFrame, leaves: DataFrame, paths: list[str]) -> DataFrame:
    """Whole epochs of each leaf, and the last place of its order that the rest of its budget reaches."""
    leaves = leaves.withColumn("_whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    leaves = leaves.withColumn("rest", F.col("budget") - F.col("_whole") * F.col("tokens"))
    piece = F.shiftright(F.col("_place"), 64 - SLICE_BITS).alias("piece")
    order = Window.partitionBy(*paths)
    pieces = sizes.groupBy(*paths, piece).agg(F.sum("n_tokens").alias("n"))
    reached = F.sum("n").over(order.orderBy("piece")).alias("reached")
    cut = (pieces.select(*paths, "piece", "n", reached).join(leaves.select(*paths, "rest"), paths)
           .where("reached - n < rest AND reached >= rest")
           .select(*paths, "piece", F.expr("rest - reached + n").alias("rest")))
    so_far = F.sum("n_tokens").over(order.orderBy("_place").rangeBetween(Window.unboundedPreceding, 0))
    inside = sizes.select("*", piece).join(cut, [*paths, "piece"]).withColumn("before", so_far - F.col("n_tokens"))
    last = inside.where("before < rest").groupBy(*paths).agg(F.max("_place").alias("_last"))
    return leaves.select(*paths, "_whole").join(last, paths, "left")
