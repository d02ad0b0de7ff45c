"""Groups and reach over links between companies, as joins that Spark runs round by round.

Every round halves what is left of a chain, so long chains take few rounds. A round's links
are checkpointed, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownerlens.session import checkpointed


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*links.columns).cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of the undirected links ``(a, b)``: ``group`` is the
    smallest node that it is connected with, over any number of links.

    In each round every node hangs its larger neighbours, then its smaller ones, below the
    smallest of them, until only stars are left. Minima are combined before the exchange, so a
    node with very many links is no bottleneck.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = checkpointed(links.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())


def reach(links: DataFrame) -> DataFrame:
    """``(a, b)``: every node ``b`` that the directed links ``(a, b)`` lead to from ``a``, over any
    number of links; a node isn't said to reach itself."""
    found = checkpointed(links.where("a != b").distinct())
    size, before = found.count(), 0
    while size != before:
        before = size
        onward = found.select(F.col("a").alias("b"), F.col("b").alias("c"))
        found = checkpointed(found.union(found.join(onward, "b").where("a != c").select("a", "c")).distinct())
        size = found.count()
    return found
