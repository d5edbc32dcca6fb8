"""Batch jobs over a folder of the project's Parquet tables.

Each function takes a session and the folder holding ``<table>.parquet`` files,
reads only the columns it needs, and returns a lazy DataFrame. Parameters carry
the defaults the reports use; ``now`` (the stand-in day for posts without a
time) defaults to the query's start time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedmetrics.operators import engagement as eng
from feedmetrics.operators import messages as msg
from feedmetrics.operators import contributors, orders, postal, posters, posts, regions, retail, text
from feedmetrics.plans import views
from feedmetrics.sources.tables import read_table


def _post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_messages")


def _postal_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postal_messages")


# ------------------------------------------------------------------ engagement


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct post messages parsed into 15 typed columns, English and French only."""
    return eng.parse_posts(_post_messages(spark, tables_dir))


def flatten_struct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct post message's payload lifted into 15 top-level columns, unfiltered."""
    return eng.flatten_posts(_post_messages(spark, tables_dir))


def _buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = eng.parse_posts(_post_messages(spark, tables_dir), fields=eng.FIGURE_FIELDS)
    return eng.quarter_hour_buckets(posts)


def quarter_hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kept post: id, UTC day, quarter-hour label and repost flag."""
    return _buckets(spark, tables_dir)


def engagement_by_quarter_hour(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Posts, reposted posts and repost rate per day and quarter hour (one row per bucket)."""
    return eng.engagement_by_quarter_hour(_buckets(spark, tables_dir), now)


def engagement_per_post(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The bucket figures repeated on every post's row."""
    return eng.engagement_per_post(_buckets(spark, tables_dir), now)


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, the number of posts with an id in its bucket."""
    return eng.bucket_post_count(_buckets(spark, tables_dir))


def window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, the number of reposted posts in its bucket."""
    return eng.bucket_reposted_count(_buckets(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The engagement figures numbered by label (NULL first), then day."""
    return eng.order_report(engagement_by_quarter_hour(spark, tables_dir, now))


def engagement_by_hour(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Posts, reposted posts and repost rate per day and hour."""
    return eng.engagement_by_hour(engagement_by_quarter_hour(spark, tables_dir, now))


def engagement_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, kept posts, late arrivals and the largest arrival delay in seconds."""
    return eng.arrival_lateness(_post_messages(spark, tables_dir))


def distinct_posters_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct posters per day and quarter hour."""
    posts = eng.parse_posts(_post_messages(spark, tables_dir), fields=("event_date", "userid"))
    return eng.distinct_posters(posts)


def poster_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posters of each first day came back on each later day."""
    return posters.poster_retention(_post_messages(spark, tables_dir))


# -------------------------------------------------------------------- messages


def message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of each distinct post message."""
    return msg.message_values(_post_messages(spark, tables_dir))


def topic_inspect(spark: SparkSession, tables_dir: str, topic: str = "feed-posts") -> DataFrame:
    """Every distinct message of one topic, with its envelope fields."""
    return msg.topic_listing(_post_messages(spark, tables_dir), topic)


def message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post and postal messages merged, each (topic, partition, offset) once."""
    return msg.merge_message_tables(_post_messages(spark, tables_dir), _postal_messages(spark, tables_dir))


def json_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postal messages with their payload parsed into the four postal fields."""
    return postal.parse_postal(_postal_messages(spark, tables_dir))


def postal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zip code of every distinct postal message, NULL when it does not parse."""
    return postal.zip_codes(_postal_messages(spark, tables_dir))


# ------------------------------------------------------------------ feed posts


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_posts")


def filter_language(spark: SparkSession, tables_dir: str, langs: Sequence[str] = ("fr",)) -> DataFrame:
    """Feed posts written in one of the given language codes, matched exactly."""
    return posts.filter_language(_feed(spark, tables_dir), langs)


def track_terms(spark: SparkSession, tables_dir: str, terms: Sequence[str] = posts.DEFAULT_TERMS) -> DataFrame:
    """Feed posts mentioning a tracked term as a whole word, ignoring case."""
    return posts.track_terms(_feed(spark, tables_dir), terms)


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each feed post."""
    return posts.post_texts(_feed(spark, tables_dir))


def post_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, contributors and language of each feed post."""
    return posts.post_details(_feed(spark, tables_dir))


def hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence in feed post texts."""
    return posts.hashtags(_feed(spark, tables_dir))


def hashtags_by_language(spark: SparkSession, tables_dir: str, lang: str = "fr") -> DataFrame:
    """Hashtag occurrences of the posts in one language."""
    return posts.hashtags_by_language(_feed(spark, tables_dir), lang)


def hashtags_with_prefix(
    spark: SparkSession, tables_dir: str, lang: str = "fr", prefix: str = "#big_data"
) -> DataFrame:
    """Tokens of one language's posts that start with a tag prefix."""
    return posts.hashtags_with_prefix(_feed(spark, tables_dir), lang, prefix)


def hashtag_window_counts(spark: SparkSession, tables_dir: str, lang: str = "fr") -> DataFrame:
    """Hashtag counts over sliding five-minute windows advancing every 15 seconds."""
    return posts.hashtag_window_counts(_feed(spark, tables_dir), lang)


def hashtag_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent hashtags of each language."""
    return posts.hashtag_top_k(_feed(spark, tables_dir), k)


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A preview of n feed posts, in no defined order."""
    return _feed(spark, tables_dir).limit(n)


def hashtag_trends(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags of each language and day that rose most against the week before."""
    return posts.hashtag_trends(_feed(spark, tables_dir), k)


# ---------------------------------------------------------------------- retail


def contributor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contributor's group: all who are linked by shared posts, directly or through others."""
    return contributors.contributor_groups(read_table(spark, tables_dir, "feed_posts"))


def regional_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and repost rate per day and state, by the postal record in force when a post was written."""
    return regions.regional_engagement(_post_messages(spark, tables_dir), _postal_messages(spark, tables_dir))


def _retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_lines")


def retail_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client, stock code and invoice number of each retail line as integers."""
    return retail.retail_identifiers(_retail(spark, tables_dir))


def retail_enrich(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Retail lines with order key, line total, audit time and discounts."""
    return retail.retail_enrich(_retail(spark, tables_dir), now)


def retail_undiscounted(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Enriched lines without tier discount sold in the United Kingdom, France or the USA."""
    return retail.retail_undiscounted(retail_enrich(spark, tables_dir, now))


def retail_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and summed net totals per country."""
    return retail.country_totals(retail_enrich(spark, tables_dir))


def retail_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and net totals per invoice, cancellations flagged."""
    return retail.invoice_totals(retail_enrich(spark, tables_dir))


def retail_basket_rules(spark: SparkSession, tables_dir: str, least_support: float = 0.01) -> DataFrame:
    """Pairs of goods bought together, with support, confidence and lift."""
    return retail.basket_rules(_retail(spark, tables_dir), least_support)


def retail_suggestions(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Goods that each client may want, by what buyers of their goods also buy."""
    lines = _retail(spark, tables_dir)
    return retail.suggestions(lines, retail.basket_rules(lines), top)


def retail_client_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's last day, invoices and spend, scored from 1 to 5."""
    return retail.client_value(_retail(spark, tables_dir))


def integer_divide(spark: SparkSession, tables_dir: str, pack_size: int = 12) -> DataFrame:
    """Whole packs per retail line, truncated toward zero; a zero pack size fails."""
    return retail.full_packs(_retail(spark, tables_dir), pack_size)


# ---------------------------------------------------------------------- orders


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines paired with their orders by exact order id text."""
    return orders.join_inner(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "shop_orders"))


def join_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to their orders and products by exact id text."""
    return orders.join_three_way(
        read_table(spark, tables_dir, "order_lines"),
        read_table(spark, tables_dir, "shop_orders"),
        read_table(spark, tables_dir, "products"),
    )


def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and orders, keeping unmatched rows of both sides."""
    return orders.join_full_outer(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "shop_orders")
    )


def order_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of ordered goods per month and category, with subtotals and a grand total."""
    names = ("order_lines", "shop_orders", "products")
    return orders.order_value_report(*(read_table(spark, tables_dir, name) for name in names))


def lenient_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line ids and quantity read as integers, NULL for anything else."""
    return orders.lenient_line_numbers(read_table(spark, tables_dir, "order_lines"))


# ------------------------------------------------------------------------ text


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of text lines."""
    return text.row_count(_text(spark, tables_dir))


def line_profile(spark: SparkSession, tables_dir: str, keyword: str = "data") -> DataFrame:
    """Upper-cased text, tokens, length and keyword flag per line."""
    return text.line_profile(_text(spark, tables_dir), keyword)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word."""
    return text.word_count(_text(spark, tables_dir))


def trimmed_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each line after trimming control characters and spaces."""
    return text.line_trimmed_length(_text(spark, tables_dir))


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = "data") -> DataFrame:
    """(word, 1) pairs of the words containing a substring."""
    return text.filter_contains(_text(spark, tables_dir), needle)


# ----------------------------------------------------------------------- views


def temp_view_sql(spark: SparkSession, tables_dir: str, view: str = "posts", now=None) -> DataFrame:
    """Quarter-hour figures computed by SQL over the parsed posts registered as a session view."""
    parsed = eng.parse_posts(_post_messages(spark, tables_dir), fields=eng.FIGURE_FIELDS)
    return views.figures_over_session_view(spark, parsed, view, now)


def global_view_sql(spark: SparkSession, tables_dir: str, view: str = "postal_events") -> DataFrame:
    """Parsed postal events shared as a global view and read back from a second session."""
    return views.read_from_other_session(spark, postal.parse_postal(_postal_messages(spark, tables_dir)), view)
