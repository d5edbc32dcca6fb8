"""How many posters come back after the day of their first post."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import utc_day
from feedmetrics.operators.engagement import parse_post_payloads, repost_pct


def poster_retention(envelopes: DataFrame) -> DataFrame:
    """For each UTC day and number of days after it: how many of the posters who first appeared on the day posted then.

    Each poster's days are gathered as a set before the shuffle, so replayed messages need no removal and a poster
    with a third of all posts is no more work than any other. Posts without a poster or a time are left out.
    """
    posts = parse_post_payloads(envelopes, fields=("event_date", "userid"), keep=()).dropna()
    days = posts.groupBy("userid").agg(F.collect_set(utc_day("event_date").cast("date")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("returned"))
    # All posters of a first day posted on it.
    posters = F.max(F.when(F.col("days_after") == 0, F.col("returned"))).over(Window.partitionBy("first_day"))
    counts = counts.withColumn("posters", posters)
    return counts.select("first_day", "days_after", "posters", "returned", repost_pct(F.col("returned"), F.col("posters")).alias("returned_pct"))
