"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborcube.llm.tables import shuffled, written


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(shuffled(least), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them. Links have a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(shuffled(least), "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that is not the
    smallest of its component.

    ``links`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate until
    every node is linked to its component's smallest node; each round writes its links, so the
    plan stays short. Nodes without links, and each component's smallest node, have no row.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = written(ordered.where("a > b").distinct(), "links")
    state = None
    while True:
        now = written(_small_star(_large_star(now)), "links")
        size, mark = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (size, mark) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = (size, mark)
