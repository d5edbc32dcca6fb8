"""Engagement figures of English and French posts per day and quarter hour.

The path is: message envelopes -> parsed posts -> bucketed posts -> figures.
Parsing is narrow (one message at a time) and runs before any shuffle, so the
deduplication and aggregation shuffles carry a few small columns instead of the
JSON payload. Bucket totals are partial aggregates, so a hot bucket or a hot
poster costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import (
    parse_iso_utc,
    quarter_hour_label,
    round_half_up,
    timestamp_literal,
    utc_day,
)
from feedmetrics.functions.payloads import parse_payloads
from feedmetrics.functions.schemas import MESSAGE_ID, POST_COLUMNS, post_payload_schema
from feedmetrics.operators.messages import distinct_messages

DEFAULT_LANGS: tuple[str, ...] = ("en", "fr")
BUCKET: tuple[str, ...] = ("event_day", "quarter_hour")
# Fields the figures need; parsing only these keeps the JSON conversion cheap.
# The language is parsed for the filter but not carried past it.
FIGURE_FIELDS: tuple[str, ...] = ("event_date", "id", "retweetCount")


def parse_post_payloads(
    envelopes: DataFrame,
    fields: Sequence[str] | None = None,
    langs: Iterable[str] | None = DEFAULT_LANGS,
    keep: Sequence[str] = MESSAGE_ID,
) -> DataFrame:
    """Parse each message's value into typed post columns, message by message.

    ``keep`` names envelope columns carried next to the post fields (the message
    identity by default, for deduplication). ``langs`` keeps posts whose parsed
    lang equals one of the codes exactly; None keeps every message, parsed or not.
    Field names are case-sensitive; absent, null or mistyped fields are NULL.
    Works on batch and streaming frames alike.
    """
    wanted = list(POST_COLUMNS if fields is None else fields)
    parse_fields = list(wanted)
    if langs is not None and "lang" not in parse_fields:
        parse_fields.append("lang")
    parsed = parse_payloads(envelopes, post_payload_schema(parse_fields), keep)
    if langs is not None:
        parsed = parsed.where(F.col("lang").isin(list(langs)))
    columns: list[Column] = []
    for name in wanted:
        if name == "event_date":
            columns.append(parse_iso_utc(F.col("event_date")).alias("event_date"))
        else:
            columns.append(F.col(name))
    return parsed.select(*keep, *columns)


def parse_posts(
    envelopes: DataFrame,
    fields: Sequence[str] | None = None,
    langs: Iterable[str] | None = DEFAULT_LANGS,
    come_once: bool = False,
) -> DataFrame:
    """Distinct messages parsed into post columns, English and French only by default.

    Rows repeating (topic, partition, offset) are one message; the same post id
    under two offsets stays two posts. ``come_once`` says that no row repeats another, as in a
    stream that delivers each message once; then no shuffle is needed.
    """
    keyed = parse_post_payloads(envelopes.select(*MESSAGE_ID, "value"), fields, langs)
    wanted = list(POST_COLUMNS if fields is None else fields)
    return (keyed if come_once else distinct_messages(keyed)).select(*wanted)


def flatten_posts(envelopes: DataFrame) -> DataFrame:
    """Every distinct message's payload as 15 top-level post columns, with no filter."""
    return parse_posts(envelopes, langs=None)


def repost_flag(retweet_count: Column) -> Column:
    """1 when the post was reposted at least once, else 0; NULL counts as 0."""
    return F.when(retweet_count > 0, F.lit(1)).otherwise(F.lit(0))


def quarter_hour_buckets(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per post: id, UTC day, quarter-hour label and repost flag (NULL time -> NULL labels).

    ``keep`` names further post columns carried along, e.g. a batch number.
    """
    return posts.select(
        *keep,
        F.col("id"),
        utc_day("event_date").alias("event_day"),
        quarter_hour_label("event_date").alias("quarter_hour"),
        repost_flag(F.col("retweetCount")).alias("reposted"),
    )


def repost_pct(reposted: Column, posts: Column) -> Column:
    """(reposted / posts) * 100 in doubles, rounded half up to 2 places; NULL for 0 posts."""
    return round_half_up(F.try_divide(reposted.cast("double"), posts.cast("double")) * 100, 2)


def _fill_day(now) -> Column:
    return F.coalesce(F.col("event_day"), utc_day(timestamp_literal(now)))


def bucket_totals(buckets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """post_count (non-NULL ids) and reposted_count per (event_day, quarter_hour), within ``by`` groups."""
    return buckets.groupBy(*by, *BUCKET).agg(
        F.count("id").alias("post_count"),
        F.sum("reposted").cast("long").alias("reposted_count"),
    )


def engagement_by_quarter_hour(buckets: DataFrame, now=None, by: Sequence[str] = ()) -> DataFrame:
    """One row per bucket with posts, reposted posts and repost rate.

    Posts without a time form one bucket whose day becomes ``now`` (UTC); its
    label stays NULL. ``now`` defaults to the query's start time. ``by`` adds
    grouping columns kept in front, for figures per batch or per topic.
    """
    totals = bucket_totals(buckets, by)
    return totals.select(
        *by,
        _fill_day(now).alias("event_day"),
        "quarter_hour",
        "post_count",
        "reposted_count",
        repost_pct(F.col("reposted_count"), F.col("post_count")).alias("repost_pct"),
    )


def _with_bucket_totals(buckets: DataFrame) -> DataFrame:
    # Totals are a partial aggregate joined back on the bucket. The totals side
    # has one row per bucket, so adaptive execution broadcasts it once its
    # measured size is under the broadcast threshold and keeps a shuffle join
    # (with skew splitting) otherwise. NULL buckets match with null-safe equality.
    totals = bucket_totals(buckets).withColumnsRenamed({"event_day": "_day", "quarter_hour": "_quarter"})
    on = F.col("event_day").eqNullSafe(F.col("_day")) & F.col("quarter_hour").eqNullSafe(F.col("_quarter"))
    return buckets.join(totals, on, "inner").drop("_day", "_quarter")


def engagement_per_post(buckets: DataFrame, now=None) -> DataFrame:
    """The bucket's figures repeated on every post's row (n posts -> n equal rows)."""
    joined = _with_bucket_totals(buckets)
    return joined.select(
        _fill_day(now).alias("event_day"),
        "quarter_hour",
        "post_count",
        "reposted_count",
        repost_pct(F.col("reposted_count"), F.col("post_count")).alias("repost_pct"),
    )


def bucket_post_count(buckets: DataFrame) -> DataFrame:
    """Per post: its id, day, label and the bucket's count of posts with an id."""
    return _with_bucket_totals(buckets).select("id", *BUCKET, "post_count")


def bucket_reposted_count(buckets: DataFrame) -> DataFrame:
    """Per post: its id, day, label and the bucket's number of reposted posts."""
    return _with_bucket_totals(buckets).select("id", *BUCKET, "reposted_count")


def merge_engagement(partials: DataFrame) -> DataFrame:
    """Merge partial figures of successive batches into one row per bucket.

    Counts add up; the rate is recomputed from the sums, never averaged.
    """
    sums = partials.groupBy(*BUCKET).agg(
        F.sum("post_count").cast("long").alias("post_count"),
        F.sum("reposted_count").cast("long").alias("reposted_count"),
    )
    return sums.select(
        *BUCKET,
        "post_count",
        "reposted_count",
        repost_pct(F.col("reposted_count"), F.col("post_count")).alias("repost_pct"),
    )


def arrival_lateness(envelopes: DataFrame, late_after_seconds: int = 900) -> DataFrame:
    """Per UTC event day: kept posts, posts arriving late, and the largest delay.

    A post is late when its message arrived more than ``late_after_seconds``
    (one quarter hour by default) after its event time. The largest delay bounds
    the watermark an event-time stream needs to lose no post; it is given in
    whole seconds, rounded down. Posts without a time are left out; each message
    counts once.
    """
    keyed = parse_post_payloads(
        envelopes.select(*MESSAGE_ID, "value", "timestamp"), fields=("event_date",), keep=(*MESSAGE_ID, "timestamp")
    )
    timed = distinct_messages(keyed).where(F.col("event_date").isNotNull())
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_date")
    counts = timed.groupBy(utc_day("event_date").alias("event_day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(delay_us > late_after_seconds * 1_000_000, 1)).alias("late_posts"),
        F.max(delay_us).alias("max_delay_us"),
    )
    whole_seconds = F.floor(F.col("max_delay_us") / 1_000_000).cast("long")
    return counts.select("event_day", "posts", "late_posts", whole_seconds.alias("max_delay_seconds"))


def engagement_by_hour(figures: DataFrame) -> DataFrame:
    """Roll quarter-hour figures up to hours: one row per (event_day, hour 'HH').

    Counts add up over the hour's quarters and the rate is recomputed from the
    sums. The bucket of posts without a time keeps a NULL hour.
    """
    hourly = figures.withColumn("hour", F.substring("quarter_hour", 1, 2))
    sums = hourly.groupBy("event_day", "hour").agg(
        F.sum("post_count").cast("long").alias("post_count"),
        F.sum("reposted_count").cast("long").alias("reposted_count"),
    )
    return sums.select(
        "event_day",
        "hour",
        "post_count",
        "reposted_count",
        repost_pct(F.col("reposted_count"), F.col("post_count")).alias("repost_pct"),
    )


def order_report(figures: DataFrame) -> DataFrame:
    """Number the figures by quarter-hour label (NULL first), then day: position 1..n.

    At most 97 labels exist (96 quarter hours and NULL), so the label counts are
    a table of bounded size: their running offsets are computed in one small
    window and broadcast. Within a label, days are ranked in a window partitioned
    by label, so no task ever receives the whole report.
    """
    # Counting over both totals (never NULL) makes this branch need the same columns as the other,
    # so that the figures are computed once and their shuffle is reused.
    rows = F.count_if(F.col("post_count") + F.col("reposted_count") >= 0)
    label_sizes = figures.groupBy("quarter_hour").agg(rows.alias("_n"))
    ordered_labels = Window.orderBy(F.col("quarter_hour").asc_nulls_first())
    label_offsets = label_sizes.select(
        "quarter_hour",
        (F.sum("_n").over(ordered_labels.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    within_label = Window.partitionBy("quarter_hour").orderBy(F.col("event_day").asc_nulls_first())
    ranked = figures.withColumn("_rank", F.row_number().over(within_label))
    offsets = F.broadcast(label_offsets.withColumnRenamed("quarter_hour", "_label"))
    joined = ranked.join(offsets, F.col("quarter_hour").eqNullSafe(F.col("_label")), "inner")
    return joined.select(
        (F.col("_before") + F.col("_rank")).cast("long").alias("position"),
        "event_day",
        "quarter_hour",
        "post_count",
        "reposted_count",
        "repost_pct",
    ).orderBy("position")


def distinct_posters(posts: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct non-NULL userids per bucket, posts without a time left out.

    HyperLogLog++ sketches merge map-side, so a poster who writes a third of all
    posts adds nothing to any task's load. A relative standard error of 2% keeps
    each sketch at 4,096 registers; halving the error quadruples the registers
    and more than doubles the cost of the aggregation.
    """
    timed = posts.where(F.col("event_date").isNotNull())
    return timed.groupBy(
        utc_day("event_date").alias("event_day"),
        quarter_hour_label("event_date").alias("quarter_hour"),
    ).agg(F.approx_count_distinct("userid", relative_sd).cast("long").alias("poster_estimate"))
