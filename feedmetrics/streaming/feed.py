"""Streaming feed posts landed as JSON-lines files.

The landing folder is read with the fixed feed schema; each file is processed
once, also across restarts, because the file source records processed files in
the checkpoint. Posts are filtered by tracked terms, archived per batch and
published to a topic, or counted per hashtag over sliding windows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.functions.columns import above_watermark, hashtag_tokens
from feedmetrics.functions.schemas import FEED_SCHEMA
from feedmetrics.operators.posts import track_terms
from feedmetrics.sources.topics import TopicCluster, publish
from feedmetrics.streaming.sinks import BatchFunction, fan_out

# Landed times carry six fraction digits and an offset.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RELAY_TERMS: tuple[str, ...] = ("#big_data",)


def read_landed_feed(spark: SparkSession, landing_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed posts from new JSON-lines files in ``landing_folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("timestampFormat", FEED_TIME_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_folder)


def write_landed_feed(feed: DataFrame, landing_folder: str, mode: str = "append", by: Iterable[str] = ()) -> None:
    """Land feed posts as JSON-lines files with the timestamp format the stream reads, in a folder for each value of ``by``."""
    feed.write.mode(mode).partitionBy(*by).option("timestampFormat", FEED_TIME_FORMAT).json(landing_folder)


def relay_payload(posts: DataFrame, payload: str = "text") -> DataFrame:
    """One ``value`` per post with text: the text itself, or the whole post as JSON."""
    with_text = posts.where(F.col("text").isNotNull())
    if payload == "text":
        return with_text.select(F.col("text").alias("value"))
    if payload == "json":
        as_json = F.to_json(F.struct(*posts.columns), {"timestampFormat": FEED_TIME_FORMAT})
        return with_text.select(as_json.alias("value"))
    raise ValueError("payload must be 'text' or 'json'")


def text_archive_writer(prefix: str, suffix: str = "json", archive_format: str = "text") -> BatchFunction:
    """Batch function: the batch's non-NULL texts in a folder named prefix-<batch id>.<suffix>.

    'text' writes plain lines; 'json' keeps every record whole (texts with line
    breaks stay one record). A replayed batch overwrites its folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        texts = batch.where(F.col("text").isNotNull()).select(F.col("text").alias("value"))
        folder = f"{prefix}-{batch_id}.{suffix}" if suffix else f"{prefix}-{batch_id}"
        if archive_format == "text":
            texts.write.mode("overwrite").text(folder)
        else:
            texts.write.mode("overwrite").json(folder)

    return write


def topic_writer(cluster: TopicCluster, topic: str, payload: str = "text") -> BatchFunction:
    """Batch function: publish one keyless message per post with text; chunk named by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(relay_payload(batch, payload), cluster, topic, batch_id=batch_id)

    return write


def start_feed_relay(
    spark: SparkSession,
    landing_folder: str,
    brokers: str,
    archive_prefix: str,
    checkpoint: str,
    terms: Iterable[str] = RELAY_TERMS,
    topic: str = "feed-relay",
    payload: str = "text",
    archive_format: str = "text",
    trigger_seconds: int = 15,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    cluster: TopicCluster | None = None,
) -> StreamingQuery:
    """Tracked feed posts -> per-batch text archive and topic messages, reading each batch once."""
    cluster = cluster or TopicCluster(brokers)
    posts = track_terms(read_landed_feed(spark, landing_folder, max_files_per_trigger), list(terms))
    both = fan_out(text_archive_writer(archive_prefix, archive_format=archive_format), topic_writer(cluster, topic, payload))
    writer = posts.writeStream.foreachBatch(both).option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def hashtag_window_stream(
    feed: DataFrame,
    lang: str = "fr",
    watermark_delay: str = "2 hours",
    window: str = "5 minutes",
    slide: str = "15 seconds",
) -> DataFrame:
    """Streaming hashtag counts per sliding window, for append output once windows close.

    Occurrences are first counted per slide-long pane; a closed pane's count then
    goes to each window that covers it (windows align with panes, so a pane lies
    wholly inside or outside a window). Copying pane counts instead of raw
    occurrences into their window/slide windows keeps the second shuffle and its
    state small for frequent tags. The watermark is set on every post before the
    language filter, so posts in any language move event time forward.
    """
    timed = feed.where(F.col("created_at").isNotNull()).withWatermark("created_at", watermark_delay)
    in_lang = above_watermark(F.col("lang") == lang, "created_at")
    tags = timed.where(in_lang).select("created_at", F.explode(hashtag_tokens("text")).alias("hashtag"))
    panes = tags.groupBy(F.window("created_at", slide).alias("pane"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
    windows = panes.groupBy(F.window(F.window_time("pane"), window, slide).alias("w"), "hashtag").agg(
        F.sum("n").cast("long").alias("tag_count")
    )
    return windows.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "tag_count"
    )


def start_copy(
    stream: DataFrame, output_folder: str, checkpoint: str, available_now: bool = True, output_mode: str = "append"
) -> StreamingQuery:
    """Write a stream to a Parquet folder with a checkpoint (exactly-once file sink)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", output_folder)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")).start()


def batch_text_folders(prefix: str, suffix: str = "json") -> BatchFunction:
    """Per-batch plain text folders named by prefix, batch number and suffix."""
    return text_archive_writer(prefix, suffix=suffix, archive_format="text")

