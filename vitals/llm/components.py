"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitals.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, by alternating large-star and small-star.

    ``links`` has the columns ``a`` and ``b`` (long, not null), in any order and
    with repeats. The result has one row per node that has a link to another:
    ``node`` and ``component``. Each round replaces links by links to the
    smallest neighbour, so the number of links never grows and the rounds grow
    with the logarithm of a component's size. No node's neighbours are ever
    gathered: a star needs only their minimum, which is combined before the
    shuffle, and a join that spreads one node's links over many tasks.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour, the node included."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
