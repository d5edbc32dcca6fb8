"""Streaming consumption of the postal topic.

Each non-empty micro-batch is parsed, optionally shown, and written to a folder
named by its batch id. The read position is committed to the checkpoint only
after the batch function returns, so a failed batch is replayed on restart and
overwrites its own folder: no message is lost or written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.functions.schemas import MESSAGE_ID
from feedmetrics.operators.postal import parse_postal_payloads
from feedmetrics.sources.topics import TopicCluster, stream_topics
from feedmetrics.streaming.sinks import BatchFunction, batch_folder, read_once

POSTAL_TOPIC = "postal-events"


def postal_batch_writer(output_folder: str, columns=(*MESSAGE_ID, "Zipcode"), show_rows: int = 0) -> BatchFunction:
    """Batch function: skip empty batches, else parse, show and write the batch's postal rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = parse_postal_payloads(batch).select(*columns)
        if show_rows:
            rows.show(show_rows, truncate=False)
        rows.write.mode("overwrite").parquet(batch_folder(output_folder, batch_id))

    return read_once(write)


def raw_batch_writer(output_folder: str, columns=(*MESSAGE_ID, "value")) -> BatchFunction:
    """Batch function: write the batch's messages unchanged; empty batches leave no folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.select(*columns).write.mode("overwrite").parquet(batch_folder(output_folder, batch_id))

    return read_once(write)


def start_postal_consumer(
    spark: SparkSession,
    brokers: str,
    output_folder: str,
    checkpoint: str,
    topic: str = POSTAL_TOPIC,
    trigger_seconds: int = 15,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    show_rows: int = 20,
    batch_function: BatchFunction | None = None,
    cluster: TopicCluster | None = None,
    starting: str | dt.datetime = "earliest",
) -> StreamingQuery:
    """Consume the postal topic every ``trigger_seconds``; resumes from ``checkpoint``."""
    cluster = cluster or TopicCluster(brokers)
    envelopes = stream_topics(spark, cluster, [topic], starting, max_per_trigger)
    write = batch_function or postal_batch_writer(output_folder, show_rows=show_rows)
    writer = envelopes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
