"""Groups of contributors that posts link, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contributor_groups(feed: DataFrame) -> DataFrame:
    """(contributor_id, group_id, group_size) of every contributor; a group bears its smallest id.

    Every list links its members to its smallest one, so a list of n ids gives n links, not all its pairs. Then, in
    turns, each contributor's neighbours move to the smallest of them, until all stand right below the smallest id
    of their group. The number of turns grows with the logarithm of the longest chain. Each turn's links are
    checkpointed, so the session needs a checkpoint folder (``spark.checkpoint.dir``).
    """
    lists = feed.select(F.array_compact("contributors").alias("ids")).where(F.size("ids") > 0)
    links = lists.select(F.explode(F.array_distinct("ids")).alias("node"), F.array_min("ids").alias("parent")).distinct().checkpoint()
    everyone = links.select(F.col("node").alias("contributor_id")).distinct()
    links, moved = links.where("node != parent"), True
    while moved:
        # All neighbours above a contributor, and it itself, go below its smallest neighbour ...
        both = links.union(links.select("parent", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        above = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("parent"))
        above = above.distinct().checkpoint()
        # ... then whoever has several parents keeps the smallest, which the other parents join.
        least = above.groupBy("node").agg(F.min("parent").alias("least"))
        joined = above.join(least, "node").where("parent != least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        after = joined.union(least.select("node", F.col("least").alias("parent"))).distinct().checkpoint()
        moved = not (after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty())
        links = after
    group = F.coalesce("parent", "contributor_id").alias("group_id")
    found = everyone.join(links.withColumnRenamed("node", "contributor_id"), "contributor_id", "left").select("contributor_id", group)
    return found.join(found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("contributor_id", "group_id", "group_size")
