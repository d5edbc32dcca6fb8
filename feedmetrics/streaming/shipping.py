"""What each order had shipped when its wait was over, from live orders and shipped lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ORDERS = "o_orderkey long, o_custkey long, o_orderdate timestamp"
LINES = "l_orderkey long, l_shipdate timestamp"


def order_shipping(orders: DataFrame, lines: DataFrame, wait: str = "90 days", lateness: str = "1 day") -> DataFrame:
    """One row for each order with a date: its lines shipped within ``wait``, both ends included, and the first of them.

    On streams, an order comes once, when both streams have passed the end of its wait by ``lateness``, which is also how
    far rows may come out of order. A stream that runs ahead waits for the other one. State holds the orders and lines
    of the last ``wait`` only. Lines without a date or an order count nowhere.
    """
    dated = orders.select("o_orderkey", "o_custkey", "o_orderdate").where("o_orderdate IS NOT NULL")
    shipped = lines.select("l_orderkey", "l_shipdate").where("l_shipdate IS NOT NULL")
    dated, shipped = dated.withWatermark("o_orderdate", lateness), shipped.withWatermark("l_shipdate", lateness)
    in_time = F.expr(f"l_orderkey = o_orderkey AND l_shipdate >= o_orderdate AND l_shipdate <= o_orderdate + INTERVAL {wait}")
    met = dated.join(shipped, in_time, "left_outer")
    return met.groupBy("o_orderkey", "o_custkey", "o_orderdate").agg(
        F.count("l_shipdate").alias("shipped_lines"), F.min("l_shipdate").alias("first_shipped")
    )


def start_order_shipping(
    spark: SparkSession,
    orders_folder: str,
    lines_folder: str,
    output_folder: str,
    checkpoint: str,
    wait: str = "90 days",
    lateness: str = "1 day",
    trigger_seconds: int = 60,
    available_now: bool = False,
    max_per_trigger: int = 1000,
) -> StreamingQuery:
    """Folders in which Parquet files of orders and lines land -> reported orders as a Parquet table.

    A restart goes on with the open orders of the checkpoint. ``max_per_trigger`` files of each folder are read at a time.
    """

    def landed(folder: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_per_trigger).parquet(folder)

    reported = order_shipping(landed(orders_folder, ORDERS), landed(lines_folder, LINES), wait, lateness)
    writer = reported.writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_folder).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()
