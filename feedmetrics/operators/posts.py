"""Feed posts: language and term filters, hashtags, sliding-window counts, top hashtags.

Feed posts have the columns post_id, created_at, lang, text and contributors.
Everything here is a native expression over those columns and serves batch and
streaming frames alike, except the top-k ranking (batch only).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import hashtag_tokens, raw_space_split, utc_day, whitespace_tokens_lower

DEFAULT_TERMS: tuple[str, ...] = ("#big_data", "#spark")


def filter_language(feed: DataFrame, langs: Iterable[str] = ("fr",)) -> DataFrame:
    """Rows whose lang equals one of the codes exactly; case and spaces matter, NULL never matches."""
    return feed.where(F.col("lang").isin(list(langs)))


def track_terms(feed: DataFrame, terms: Iterable[str] = DEFAULT_TERMS) -> DataFrame:
    """Rows whose text mentions a term as a whole whitespace-delimited word, ignoring case.

    Text is lower-cased and split on runs of ASCII whitespace; punctuation stays
    in tokens, so '#spark,' does not match '#spark'. An empty term list keeps
    every row; NULL text is kept only then.
    """
    wanted = list(terms)
    if not wanted:
        return feed
    # The lower-cased terms fold into constants, so a long term list becomes one
    # hash set shared by all rows and each post costs one lookup per token.
    lowered = [F.lower(F.lit(t)) for t in wanted]
    mentions = F.exists(whitespace_tokens_lower("text"), lambda token: token.isin(lowered))
    return feed.where(F.col("text").isNotNull() & mentions)


def post_texts(feed: DataFrame) -> DataFrame:
    """The text of each post, one row per post, NULL kept."""
    return feed.select("text")


def post_details(feed: DataFrame) -> DataFrame:
    """Text, contributors and language of each post, unchanged."""
    return feed.select("text", "contributors", "lang")


def hashtags(feed: DataFrame) -> DataFrame:
    """One row per '#'-initial token of the space-split text; repeats count."""
    return feed.select(F.explode(hashtag_tokens("text")).alias("hashtag"))


def hashtags_by_language(feed: DataFrame, lang: str = "fr") -> DataFrame:
    """The hashtags of posts whose lang equals ``lang`` exactly."""
    return hashtags(filter_language(feed, [lang]))


def hashtags_with_prefix(feed: DataFrame, lang: str = "fr", prefix: str = "#big_data") -> DataFrame:
    """Tokens of ``lang`` posts that start with ``prefix`` (case-sensitive), as they stand."""
    tokens = F.filter(raw_space_split("text"), lambda t: t.startswith(prefix))
    return filter_language(feed, [lang]).select(F.explode(tokens).alias("hashtag"))


def timed_hashtags(feed: DataFrame, lang: str | None = "fr", time_column: str = "created_at") -> DataFrame:
    """Hashtag occurrences with their post's time, optionally for one language."""
    posts = feed if lang is None else filter_language(feed, [lang])
    return posts.select(F.col(time_column).alias("ts"), F.explode(hashtag_tokens("text")).alias("hashtag"))


def _micros(duration: str) -> int:
    """Microseconds of a Spark interval string such as '5 minutes' or '15 seconds'."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}[unit.rstrip("s")]
    return int(amount) * scale * 1_000_000


def sliding_window_rows(
    feed: DataFrame, window: str = "5 minutes", slide: str = "15 seconds", time_column: str = "created_at"
) -> DataFrame:
    """Each post once per sliding window [s, s + window) holding its time.

    Windows start at every multiple of ``slide`` since 1970-01-01 UTC; the result
    has window_start, window_end, post_id and text. Nothing is counted, so the
    output is window/slide times the input; count panes instead where counts are
    wanted. ``time_column`` picks creation time or, e.g., arrival time.
    """
    w = F.window(time_column, window, slide)
    return feed.select(w.start.alias("window_start"), w.end.alias("window_end"), "post_id", "text")


def hashtag_window_counts(
    feed: DataFrame,
    lang: str = "fr",
    window: str = "5 minutes",
    slide: str = "15 seconds",
    time_column: str = "created_at",
) -> DataFrame:
    """Occurrences of each hashtag in every sliding window, timed by ``time_column``.

    Rows are first counted per slide-long pane, then each pane count is added to
    the window/slide windows that cover it. This shuffles pane counts instead of
    copying every occurrence into each of its windows. Timing by creation time
    gives event-time windows; timing by arrival time gives the windows a
    processing-time stream would see.
    """
    window_us, slide_us = _micros(window), _micros(slide)
    if window_us % slide_us:
        raise ValueError("window length must be a multiple of the slide")
    panes_per_window = window_us // slide_us
    occurrences = timed_hashtags(feed, lang, time_column)
    pane = F.floor(F.unix_micros("ts") / F.lit(slide_us)).cast("long")
    pane_counts = occurrences.where(F.col("ts").isNotNull()).groupBy(pane.alias("pane"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    )
    starts = pane_counts.select(
        "hashtag",
        "n",
        F.explode(F.sequence(F.col("pane") - (panes_per_window - 1), F.col("pane"))).alias("start_pane"),
    )
    counts = starts.groupBy("start_pane", "hashtag").agg(F.sum("n").cast("long").alias("tag_count"))
    return counts.select(
        F.timestamp_micros(F.col("start_pane") * slide_us).alias("window_start"),
        F.timestamp_micros(F.col("start_pane") * slide_us + window_us).alias("window_end"),
        "hashtag",
        "tag_count",
    )


def hashtag_top_k(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent hashtags per stored lang (NULL lang left out).

    Ties break by hashtag in code point order. Spark plans the rank filter as a
    window group limit, applied before and after the shuffle, so each language's
    final task sees at most k candidates per upstream partition however skewed
    the languages are.
    """
    occurrences = feed.where(F.col("lang").isNotNull()).select(
        "lang", F.explode(hashtag_tokens("text")).alias("hashtag")
    )
    counts = occurrences.groupBy("lang", "hashtag").agg(F.count(F.lit(1)).alias("tag_count"))
    ranking = Window.partitionBy("lang").orderBy(F.col("tag_count").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= k).select("lang", "rank", "hashtag", "tag_count")


def hashtag_trends(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k hashtags rising most per language and UTC day, against the seven days before.

    ``rise`` is the day's count less the daily average of the week before, in which missing days
    count 0. A post delivered twice counts once. Ties break by hashtag in code point order. Only
    daily counts reach the windows: one row per hashtag and day, however frequent it is.
    """
    day = F.to_date(utc_day("created_at")).alias("day")
    once = feed.where(F.col("lang").isNotNull()).select("post_id", "lang", day, hashtag_tokens("text").alias("tags"))
    tags = once.distinct().select("lang", "day", F.explode("tags").alias("hashtag"))
    counts = tags.groupBy("lang", "day", "hashtag").agg(F.count(F.lit(1)).alias("tag_count"))
    week = Window.partitionBy("lang", "hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    trends = counts.withColumn("week_before", F.coalesce(F.sum("tag_count").over(week), F.lit(0)))
    ranking = Window.partitionBy("lang", "day").orderBy((7 * F.col("tag_count") - F.col("week_before")).desc(), "hashtag")
    ranked = trends.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
    rise = (F.col("tag_count") - F.col("week_before") / 7).alias("rise")
    return ranked.select("lang", "day", "rank", "hashtag", "tag_count", "week_before", rise)
