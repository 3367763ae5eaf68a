"""Connected components of a graph given as a table of links.

Alternates the "large star" and "small star" steps: each replaces a node's links
by links to the smallest neighbour. Every step is an aggregation with map-side
combine and an equi-join, so a node with very many links is never gathered in
one task, and the number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import checkpointed


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` that has a neighbour.

    ``component`` is the smallest node that can be reached. Direction, repeated
    links, links of a node to itself and links with a null end do not matter;
    a node without any other link is not listed.
    """
    links = checkpointed(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") > F.col("low")))
        .distinct()
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("m")).withColumn("m", F.least("node", "m"))
        large = (
            both.join(lowest, "node")
            .where(F.col("low") > F.col("node"))
            .select(F.col("low").alias("node"), F.col("m").alias("low"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(lowest, "node").where(F.col("low") > F.col("m")).select(F.col("low").alias("node"), F.col("m").alias("low"))
        links = checkpointed(small.union(lowest.select("node", F.col("m").alias("low"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("low").alias("component"))
