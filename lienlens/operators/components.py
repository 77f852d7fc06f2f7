"""Connected components of a link table, by alternating star contractions.

Every step joins links with the smallest neighbour of their end, so no neighbour list is ever
gathered, and a hub with millions of links is spread over as many tasks as the join needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in `links` (a, b); a component is its smallest node.

    Null ends and links from a node to itself are ignored; an empty table gives an empty one.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        before = after
        links = _to_smallest_below(_to_smallest_around(links)).checkpoint()


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Links every greater neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest).distinct()
