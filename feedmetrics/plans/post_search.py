"""Keyword search over feed posts, answered from a stored index.

The index has two tables. ``words`` has a row for each post and word, in the order of words, so that a search reads
only the parts that hold its words. ``posts`` has the text and length of each post.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import round_half_up, whitespace_tokens_lower
from feedmetrics.sources.topics import path_exists

_POSTS = "post_id long, text string, n_words long"
_WORDS = "word string, post_id long, occurrences long, n_words long"

# How fast further occurrences of a word stop counting, and how much a post's length counts (Okapi BM25).
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _search_words(text: str):
    return F.filter(whitespace_tokens_lower(text), lambda word: word != "")


def index_posts(spark: SparkSession, feed: DataFrame, folder: str) -> None:
    """Add to the index the posts that it lacks; rows that repeat a post id are copies.

    Posts without a word are left out. ``posts`` is written last and tells what is indexed, so a run that was stopped
    is repeated as it was; rows it wrote twice to ``words`` count once.
    """
    texts = feed.select("post_id", "text").where("post_id IS NOT NULL").distinct()
    if path_exists(spark, f"{folder}/posts"):
        texts = texts.join(spark.read.schema(_POSTS).parquet(f"{folder}/posts").select("post_id"), "post_id", "left_anti")
    posts = texts.withColumn("found", _search_words("text")).where(F.size("found") > 0)
    posts = posts.withColumn("n_words", F.size("found").cast("long"))
    words = posts.select(F.explode("found").alias("word"), "post_id", "n_words").groupBy("word", "post_id", "n_words")
    words = words.agg(F.count("*").alias("occurrences")).select("word", "post_id", "occurrences", "n_words")
    # A range of words and posts for each file: a word that most posts have is spread over many.
    ordered = words.repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id")
    ordered.write.mode("append").parquet(f"{folder}/words")
    posts.select("post_id", "text", "n_words").write.mode("append").parquet(f"{folder}/posts")


def search_posts(spark: SparkSession, folder: str, queries: Iterable[str], k: int = 10) -> DataFrame:
    """(query, rank, post_id, score, text): the ``k`` best posts for each query, best first, ties to the lower id.

    A post matches if it has any word of the query, in whatever case. Rare words, repeated ones and short posts count
    more. A query without a word, or whose words no post has, gives no row.
    """
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(_search_words("query"))).alias("word"))
    wanted = sorted({row.word for row in asked.collect()})  # as many as the caller's queries have
    posts = spark.read.schema(_POSTS).parquet(f"{folder}/posts")
    size = posts.agg(F.count("*").alias("posts"), F.avg("n_words").alias("mean_words")).first()
    found = spark.read.schema(_WORDS).parquet(f"{folder}/words").where(F.col("word").isin(wanted)).distinct()

    holders = found.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(size.posts) - F.col("holders") + 0.5) / (F.col("holders") + 0.5)).alias("rarity")
    asked = asked.join(holders, "word").select("query", "word", rarity)
    relative = F.col("n_words") / F.lit(size.mean_words)
    damping = F.col("occurrences") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * relative
    part = (F.col("rarity") * (SATURATION + 1) * F.col("occurrences") / damping).alias("part")
    parts = found.join(asked, "word").select("query", "post_id", F.struct("word", part).alias("part"))
    # Added up in the order of words, so that equal posts get equal scores.
    summed = F.aggregate(F.sort_array(F.collect_list("part")), F.lit(0.0), lambda total, one: total + one["part"])
    scored = parts.groupBy("query", "post_id").agg(round_half_up(summed, 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "post_id"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(posts.select("post_id", "text"), "post_id").select("query", "rank", "post_id", "score", "text")
