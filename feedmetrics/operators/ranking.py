"""Ranks over a whole table, without one task that sees all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_lower(rows: DataFrame, value: str) -> DataFrame:
    """(``value``, lower): for each distinct value, how many rows have a strictly lower one.

    Distinct values are dealt out by ranges. The rows of each range add up to one number, and those are summed in
    order, a row for each range; within a range, the sum runs over its own values only. Both sums need the same
    ranges, so these are checkpointed.
    """
    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, value).withColumn("range", F.spark_partition_id()).checkpoint()

    def sum_before(window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = dealt.groupBy("range").agg(F.sum("n").alias("n"))
    offsets = totals.select("range", sum_before(Window.orderBy("range")).alias("before"))
    within = dealt.select(value, "range", sum_before(Window.partitionBy("range").orderBy(value)).alias("within"))
    return within.join(F.broadcast(offsets), "range").select(value, (F.col("before") + F.col("within")).alias("lower"))
