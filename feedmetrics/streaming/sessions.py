"""Sessions of activity: runs of a poster's posts without a long silence."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmetrics.functions.columns import above_watermark
from feedmetrics.functions.schemas import MESSAGE_ID
from feedmetrics.operators.engagement import DEFAULT_LANGS, parse_post_payloads, repost_flag
from feedmetrics.sources.topics import TopicCluster, stream_topics
from feedmetrics.streaming.engagement import POST_TOPICS


def poster_sessions(
    envelopes: DataFrame, silence: str = "30 minutes", lateness: str = "3 days", langs: Iterable[str] = DEFAULT_LANGS
) -> DataFrame:
    """One row for each session: a poster's posts, each at most ``silence`` after the one before.

    Arrival order plays no part: a late post extends a session or joins two, unless it is later than
    ``lateness``. On a stream, a session is emitted once, when no post can reach it any more. Posts in any language
    move the time on, those in ``langs`` count. State holds one row for each open session, not its posts.
    """
    fields = ("event_date", "userid", "lang", "retweetCount")
    posts = parse_post_payloads(envelopes, fields=fields, langs=None)
    # A one-row generator keeps the filters on the time above it, as in the engagement stream.
    posts = posts.select(*MESSAGE_ID, "userid", "lang", "retweetCount", F.inline(F.array(F.struct("event_date"))))
    timed = posts.where(F.col("event_date").isNotNull()).withWatermark("event_date", lateness)
    counted = F.col("lang").isin(list(langs)) & F.col("userid").isNotNull()
    once = timed.where(above_watermark(counted, "event_date")).dropDuplicates([*MESSAGE_ID, "event_date"])
    sessions = once.groupBy(F.session_window("event_date", silence), "userid").agg(
        F.min("event_date").alias("session_start"),
        F.max("event_date").alias("session_end"),
        F.count(F.lit(1)).alias("post_count"),
        F.sum(repost_flag(F.col("retweetCount"))).cast("long").alias("reposted_count"),
    )
    return sessions.drop("session_window").select("userid", "session_start", "session_end", "post_count", "reposted_count")


def start_poster_sessions(
    spark: SparkSession,
    cluster: TopicCluster,
    output_folder: str,
    checkpoint: str,
    topics: Iterable[str] = POST_TOPICS,
    silence: str = "30 minutes",
    lateness: str = "3 days",
    trigger_seconds: int = 60,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    starting: str | dt.datetime = "earliest",
) -> StreamingQuery:
    """Post topics -> closed sessions as a Parquet table. A restart goes on with the open sessions of the checkpoint."""
    envelopes = stream_topics(spark, cluster, topics, starting, max_per_trigger, deduplicate=False)
    writer = poster_sessions(envelopes, silence, lateness).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", output_folder).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()
