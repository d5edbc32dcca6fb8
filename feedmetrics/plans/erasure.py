"""Erasing posters from the stored message table, for good.

The requests are stored beside the messages. Messages that are delivered again later pass them first, so an erased
poster doesn't come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.columns import utc_day
from feedmetrics.functions.schemas import ENVELOPE_COLUMNS
from feedmetrics.operators.engagement import parse_post_payloads
from feedmetrics.plans.jobs import read_message_table, upsert_messages
from feedmetrics.sources.topics import path_exists

_REQUESTS = "userid string"


def _with_poster(messages: DataFrame) -> DataFrame:
    """Messages with ``userid``: the poster that their value names, if it is a post."""
    return parse_post_payloads(messages, fields=("userid",), langs=None, keep=ENVELOPE_COLUMNS)


def without_posters(messages: DataFrame, posters: DataFrame) -> DataFrame:
    """Messages that belong to none of the ``posters`` (userid): neither by their key nor by the post they hold."""
    by_key = posters.select(F.col("userid").alias("key"))
    kept = _with_poster(messages).join(by_key, "key", "left_anti").join(posters.select("userid"), "userid", "left_anti")
    return kept.select(*ENVELOPE_COLUMNS)


def erase_posters(spark: SparkSession, posters: DataFrame, table_folder: str, requests_folder: str) -> None:
    """Remove all messages of the ``posters`` (userid) from the stored files, and remember the request.

    Only days with such messages are written again. Erasing again changes nothing. The request is stored first: if a run
    is stopped, no delivery brings a message back, and running it again erases the rest.
    """
    asked = posters.select(F.col("userid").cast("string").alias("userid")).where("userid IS NOT NULL").distinct()
    if path_exists(spark, requests_folder):
        asked_before = read_requests(spark, requests_folder)
        asked.join(asked_before, "userid", "left_anti").write.mode("append").parquet(requests_folder)
    else:
        asked.write.parquet(requests_folder)
    if not path_exists(spark, table_folder):
        return
    named = _with_poster(read_message_table(spark, table_folder)).select("key", "userid", utc_day("timestamp").alias("arrival_day"))
    by_key = named.join(asked.select(F.col("userid").alias("key")), "key", "left_semi").select("arrival_day")
    touched = by_key.union(named.join(asked, "userid", "left_semi").select("arrival_day")).distinct()
    days = [row.arrival_day for row in touched.collect()]
    if not days:
        return
    messages = read_message_table(spark, table_folder, days)
    kept = without_posters(messages, asked).withColumn("arrival_day", utc_day("timestamp"))
    # A day is only replaced if it has a row, so one without a message stands for days that lose all of theirs.
    emptied = spark.createDataFrame([(day,) for day in days], "arrival_day string").coalesce(1)
    writer = kept.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(table_folder)


def read_requests(spark: SparkSession, requests_folder: str) -> DataFrame:
    return spark.read.schema(_REQUESTS).parquet(requests_folder).distinct()


def deliver_messages(spark: SparkSession, incoming: DataFrame, table_folder: str, requests_folder: str) -> None:
    """Add new messages to the table, leaving out those of erased posters."""
    if path_exists(spark, requests_folder):
        incoming = without_posters(incoming, read_requests(spark, requests_folder))
    upsert_messages(spark, incoming, table_folder)
