"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``(a, b)``; the root is its group's smallest node.

    Each pass hangs both ends of a link lower: first the larger end under the
    smallest neighbour of the smaller one, then the smaller ends under the smallest
    of them.  The passes end when nothing moves: every node hangs under its root.
    Only a row count and a checksum reach the driver.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = stored(links.select(high, low).where("high != low").distinct(), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        ends = edges.select(F.col("low").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
        )
        lowest = stored(ends.groupBy("node").agg(F.min("near").alias("lowest")), "lowest")
        under = edges.join(lowest, F.col("low") == F.col("node")).select("high", F.col("lowest").alias("low"))
        edges = stored(under.distinct(), "links")
        firsts = stored(edges.groupBy("high").agg(F.min("low").alias("first")), "lowest")
        under = edges.join(firsts, "high").where("low != first").select(F.col("low").alias("high"), F.col("first").alias("low"))
        edges = stored(under.union(firsts.select("high", "first")).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
