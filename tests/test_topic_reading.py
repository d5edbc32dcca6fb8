"""Topic streams deliver every message once, in whatever order topics and backfills land."""

from __future__ import annotations

import datetime as dt

from feedmetrics.functions.columns import lenient_double
from feedmetrics.functions.schemas import ENVELOPE_SCHEMA
from feedmetrics.sources import files
from feedmetrics.sources.topics import TopicCluster, stream_topics


def land(spark, root, topic, chunk, offsets, arrived):
    rows = [(topic, 0, offset, None, f"message {offset}", arrived) for offset in offsets]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{root}/{topic}/{chunk}")


def test_late_topics_backfills_and_copies(spark, workdir):
    root, noon = f"{workdir}/topics", dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)

    def read_new():
        frame = stream_topics(spark, TopicCluster(root), ["a", "b"], max_per_trigger=1)
        writer = frame.writeStream.format("parquet").option("checkpointLocation", f"{workdir}/state")
        writer.trigger(availableNow=True).start(f"{workdir}/out").awaitTermination()
        return sorted((row.topic, row.offset) for row in spark.read.parquet(f"{workdir}/out").collect())

    land(spark, root, "a", "one", range(3), noon + dt.timedelta(days=9))
    land(spark, root, "b", "one", range(3), noon)
    assert read_new() == [(topic, offset) for topic in "ab" for offset in range(3)]
    land(spark, root, "a", "backfill", range(2, 6), noon - dt.timedelta(hours=5))  # offset 2 is a copy
    assert read_new() == [("a", offset) for offset in range(6)] + [("b", offset) for offset in range(3)]


def test_only_numbers_are_inferred(spark, workdir):
    spark.createDataFrame(
        [("1", "2.5", "2024-01-01", "true", "9" * 25, "5000000000"), ("2", "3", "2024-01-02", "false", "1", "1")], "a string, b string, c string, d string, e string, f string"
    ).coalesce(1).write.option("header", True).csv(f"{workdir}/csv")
    assert [kind for _, kind in files.read_csv_inferred(spark, f"{workdir}/csv").dtypes] == ["int", "double", "string", "string", "string", "bigint"]


def test_only_decimal_numbers_are_doubles(spark):
    texts = ["6", " 6.5 ", "-.5", "1e3", "6d", "0x1p3", "NaN", "Infinity", "", "x", "3,50", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(lenient_double("text")).collect()
    assert [row[0] for row in rows] == [6.0, 6.5, -0.5, 1000.0] + [None] * 8
