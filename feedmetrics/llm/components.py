"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.shared import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every higher id has one link only, and the lower end of none is the higher one of another."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(edges.select("low", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b); a component is named by its
    smallest id.

    Each round hangs the larger neighbours of a node on its smallest neighbour, then does the
    same with the smaller ones, until every link leads straight to the smallest id. The number
    of rounds grows with the logarithm of a component's size, and all work is joins and
    minima, so that no task or driver holds a component. Links of a node with itself and nulls
    are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges = stored(edges, "links")
    while not _are_stars(edges):
        # Larger neighbours of each node go to its smallest neighbour, or to itself.
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        edges = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        edges = stored(edges.distinct(), "links")
        # Each node and its smaller neighbours go to the smallest of them.
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        hung = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(hung.union(least.select("high", "least")).distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
