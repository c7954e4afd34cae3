"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardtrend.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``links`` (a, b), as (node, root).

    Each round hangs larger neighbours, then smaller ones, on a node's smallest
    neighbour, until all links end in their component's smallest node.  Nodes
    only ever meet their neighbours' minimum, so a node with very many links
    never gathers them in one place.  Null nodes and links to oneself are left out.
    """
    links = stored(links.where("a > b").union(links.where("b > a").select("b", "a")).distinct(), "links")  # a > b from here on
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a > b").distinct(), "links")
        parents = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(parents, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"),
        ).select("link.*")
        small = stored(small.where("a > b").distinct(), "links")
        if _summary(small) == _summary(links):
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(small.select("b", "b").distinct())
        links = small


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links, without gathering them."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
