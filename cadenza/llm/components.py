"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpointed


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (node, other: long): root is the least node it reaches.

    Every step hangs neighbours on the least node around (first the greater ones, then the lesser
    ones) until each component is a star.  A node with very many links is only ever a join key
    that adaptive execution may split, never one group in memory.  Each step's links go to the
    checkpoint folder, so a lost executor costs one step at most.
    Rows with a null end and links from a node to itself say nothing and are left out.
    """
    stars = checkpointed(links.select("node", "other").where("node != other").distinct())
    before = None
    while (now := _signature(stars)) != before:
        before = now
        around = _both_ways(stars)
        large = (
            around.join(_least_neighbours(around), "node")
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        least = _least_neighbours(down)
        small = (
            down.join(least, "node")
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("l"))
            .select("l.*")
        )
        stars = checkpointed(small.where("node != other").distinct())
    roots = stars.select(F.col("node"), F.col("other").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
