"""Streaming engagement figures from the post topics.

Two modes:

* **event time** (``start_engagement_stream``): buckets are 15-minute event-time
  windows held in state until the watermark passes them, then written once as
  headerless CSV. Whole buckets, whatever the arrival order; posts later than the
  watermark delay are dropped.
* **per batch** (``start_engagement_per_batch``): each micro-batch yields its
  own partial figures, appended as one CSV folder per batch, as the KPI feed has
  always been produced; ``operators.engagement.merge_engagement`` turns the
  partials into whole buckets.

Both write one folder per batch id, so a replayed batch replaces its own output,
and both write an idle marker when a trigger found no message at all. The marker
follows the query's progress, not ``foreachBatch``: Spark calls that without
input for its own watermark batches, and not at all for idle triggers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.functions.columns import above_watermark, quarter_hour_label, utc_day
from feedmetrics.functions.schemas import MESSAGE_ID
from feedmetrics.operators import engagement as eng
from feedmetrics.plans.jobs import upsert_engagement
from feedmetrics.sinks.files import overwrite_csv
from feedmetrics.sources.topics import TopicCluster, stream_topics
from feedmetrics.streaming.sinks import (
    BatchFunction,
    IdleMarkerListener,
    batch_folder,
    consumed_rows,
    read_once,
    write_idle_marker,
)

POST_TOPICS: tuple[str, ...] = ("feed-posts", "feed-posts-backfill")


def closed_bucket_figures(
    envelopes: DataFrame,
    watermark_delay: str = "3 days",
    bucket: str = "15 minutes",
    langs: Iterable[str] = eng.DEFAULT_LANGS,
    deduplicate: bool = True,
    clock_tolerance: str = "1 day",
) -> DataFrame:
    """Streaming figures per event-time bucket, emitted once the watermark closes the bucket.

    The watermark is set on every timed message before the language filter, so
    traffic in any language moves event time forward. With ``deduplicate``,
    messages are deduplicated on their identity within the watermark, so a
    replayed copy never counts twice; a source that cannot replay (Kafka under a
    checkpoint) skips that state.

    A post dated more than ``clock_tolerance`` after its message arrived has an impossible date,
    which must not close the buckets of all other posts. Such posts are timed by the latest time that
    they can have, but count in the bucket that they name. Such a bucket may come in several parts, which
    ``merge_engagement`` adds up.
    """
    fields = (*eng.FIGURE_FIELDS, "lang")
    parsed = eng.parse_post_payloads(envelopes, fields=fields, langs=None, keep=(*MESSAGE_ID, "timestamp"))
    latest = F.col("timestamp") + F.expr(f"INTERVAL {clock_tolerance}")
    is_impossible = F.col("event_date") > latest
    named = F.struct(utc_day("event_date").alias("day"), quarter_hour_label("event_date").alias("quarter_hour"))
    time = F.struct(
        F.when(is_impossible, latest).otherwise(F.col("event_date")).alias("event_date"), F.when(is_impossible, named).alias("named")
    )
    # A one-row generator keeps the filters on the time above it. Over a plain projection, the optimizer would
    # work out the time of every message several times more in the filter itself.
    parsed = parsed.select(*MESSAGE_ID, "id", "retweetCount", "lang", F.inline(F.array(time)))
    timed = parsed.where(F.col("event_date").isNotNull()).withWatermark("event_date", watermark_delay)
    kept = timed.where(above_watermark(F.col("lang").isin(list(langs)), "event_date"))
    if deduplicate:
        kept = kept.dropDuplicatesWithinWatermark(list(MESSAGE_ID))
    totals = kept.groupBy(F.window("event_date", bucket).alias("bucket"), "named").agg(
        F.count("id").alias("post_count"),
        F.sum(eng.repost_flag(F.col("retweetCount"))).cast("long").alias("reposted_count"),
    )
    return totals.select(
        F.coalesce("named.day", utc_day(F.col("bucket.start"))).alias("event_day"),
        F.coalesce("named.quarter_hour", quarter_hour_label(F.col("bucket.start"))).alias("quarter_hour"),
        "post_count",
        "reposted_count",
        eng.repost_pct(F.col("reposted_count"), F.col("post_count")).alias("repost_pct"),
    )


def _trigger(writer, trigger_seconds: int | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{trigger_seconds} seconds")


def _start_with_idle_marker(
    spark: SparkSession, writer, status_folder: str | None, trigger_seconds: int, available_now: bool
) -> StreamingQuery:
    """Start the query; write the idle marker when a trigger found no message.

    A bounded run waits for the end and checks the input row count. A continuous
    run registers a listener for the query's idle events.
    """
    query = _trigger(writer, trigger_seconds, available_now).start()
    if status_folder is None:
        return query
    if available_now:
        query.awaitTermination()
        if consumed_rows(query) == 0:
            write_idle_marker(spark, status_folder)
    else:
        spark.streams.addListener(IdleMarkerListener(spark, status_folder, query.id))
    return query


def start_engagement_stream(
    spark: SparkSession,
    brokers: str,
    output_folder: str,
    checkpoint: str,
    status_folder: str | None = None,
    topics: Iterable[str] = POST_TOPICS,
    watermark_delay: str = "3 days",
    trigger_seconds: int = 600,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    cluster: TopicCluster | None = None,
    starting: str | dt.datetime = "earliest",
) -> StreamingQuery:
    """Post topics -> closed quarter-hour buckets as headerless CSV, one folder per batch.

    Resumes from ``checkpoint`` with only new messages. With ``available_now`` the
    query processes what is there and stops.
    """
    cluster = cluster or TopicCluster(brokers)
    envelopes = stream_topics(spark, cluster, topics, starting, max_per_trigger, deduplicate=False)
    figures = closed_bucket_figures(envelopes, watermark_delay, deduplicate=cluster.is_folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A trigger emits only the buckets the watermark just closed (at most a
        # few days' worth of quarter hours), so one CSV part per batch suffices
        # instead of one per state partition.
        overwrite_csv(batch, batch_folder(output_folder, batch_id), single_file=True)

    writer = figures.writeStream.outputMode("append").foreachBatch(read_once(write)).option("checkpointLocation", checkpoint)
    return _start_with_idle_marker(spark, writer, status_folder, trigger_seconds, available_now)


def partial_figures_writer(output_folder: str, now=None, kpi_folder: str | None = None) -> BatchFunction:
    """Batch function: a batch's own figures as one CSV folder; an empty batch writes nothing.

    The batch holds each message once. Only the few fields that the figures need are held while they are worked out.
    A batch whose messages all fail the language filter writes an empty folder
    and no marker: messages did arrive. With ``kpi_folder``, the batch's partial
    figures are also upserted under its batch id into a KPI table that holds one
    merged row per bucket (``plans.jobs.upsert_engagement``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        posts = eng.parse_posts(batch, fields=(*eng.FIGURE_FIELDS, "lang"), langs=None, come_once=True).persist()
        kept = posts.where(F.col("lang").isin(list(eng.DEFAULT_LANGS)))
        figures = eng.engagement_by_quarter_hour(eng.quarter_hour_buckets(kept), now).persist()
        try:
            if posts.isEmpty():
                return
            overwrite_csv(figures, batch_folder(output_folder, batch_id), single_file=True)
            if kpi_folder is not None:
                upsert_engagement(batch.sparkSession, figures.withColumn("batch_id", F.lit(batch_id)), kpi_folder)
        finally:
            figures.unpersist()
            posts.unpersist()

    return write


def start_engagement_per_batch(
    spark: SparkSession,
    brokers: str,
    output_folder: str,
    checkpoint: str,
    status_folder: str | None = None,
    topics: Iterable[str] = POST_TOPICS,
    now=None,
    trigger_seconds: int = 600,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    cluster: TopicCluster | None = None,
    kpi_folder: str | None = None,
    starting: str | dt.datetime = "earliest",
) -> StreamingQuery:
    """Post topics -> each micro-batch's partial figures appended as CSV, idle marker when empty.

    With ``kpi_folder`` the partials are also merged into a KPI table of whole buckets.
    """
    cluster = cluster or TopicCluster(brokers)
    envelopes = stream_topics(spark, cluster, topics, starting, max_per_trigger)
    writer = (
        envelopes.writeStream.foreachBatch(partial_figures_writer(output_folder, now, kpi_folder))
        .option("checkpointLocation", checkpoint)
    )
    return _start_with_idle_marker(spark, writer, status_folder, trigger_seconds, available_now)


def parsed_posts_writer(output_folder: str) -> BatchFunction:
    """Batch function: the batch's messages, each in it once, parsed into English and French posts, one folder per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        eng.parse_posts(batch, come_once=True).write.mode("overwrite").parquet(batch_folder(output_folder, batch_id))

    return write


def start_post_parsing(
    spark: SparkSession,
    brokers: str,
    output_folder: str,
    checkpoint: str,
    topics: Iterable[str] = POST_TOPICS,
    trigger_seconds: int = 15,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    cluster: TopicCluster | None = None,
    starting: str | dt.datetime = "earliest",
) -> StreamingQuery:
    """Parse every micro-batch of the post topics at a fixed trigger interval; each message once."""
    cluster = cluster or TopicCluster(brokers)
    envelopes = stream_topics(spark, cluster, topics, starting, max_per_trigger)
    writer = envelopes.writeStream.foreachBatch(parsed_posts_writer(output_folder)).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, trigger_seconds, available_now).start()
