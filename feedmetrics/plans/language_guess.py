"""Guess the language of posts whose language code is missing or of no use.

A naive Bayes model of words learns from posts with a known language; hashtags, which all languages share, don't
count. It is saved once; later runs load it and guess. A fifth of the known posts never take part in learning and tell how often guesses are right.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANGUAGES: tuple[str, ...] = ("en", "fr", "de", "es")
WORD_SLOTS = 1 << 16  # words are told apart by so many hash values
BETWEEN_WORDS = r"#\S*|[^\p{L}\p{M}]+"


def is_held_out() -> Column:
    """Whether a post is kept from learning."""
    return F.col("post_id") % 5 == 0


def distinct_posts(feed: DataFrame) -> DataFrame:
    """post_id, lang and text of every post with a text; posts delivered again count once."""
    return feed.where(F.col("text").isNotNull()).select("post_id", "lang", "text").dropDuplicates(["post_id"])


def learn_languages(posts: DataFrame) -> PipelineModel:
    """A model learned from the posts of a known language that aren't held out."""
    known = posts.where(F.col("lang").isin(*LANGUAGES) & ~is_held_out())
    if known.isEmpty():
        raise ValueError("no post of a known language to learn from")
    number = F.array_position(F.array(*map(F.lit, LANGUAGES)), F.col("lang")) - 1
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=BETWEEN_WORDS)
    found = HashingTF(numFeatures=WORD_SLOTS, binary=True, inputCol="words", outputCol="features")
    steps = [words, found, NaiveBayes(labelCol="number", featuresCol="features")]
    return Pipeline(stages=steps).fit(known.withColumn("number", number.cast("double")))


def save_model(model: PipelineModel, folder: str) -> None:
    model.write().overwrite().save(folder)


def guess_languages(posts: DataFrame, model_folder: str) -> DataFrame:
    """(post_id, lang, guessed_lang) of every post, by a saved model. A guess follows from the text alone."""
    guessed = PipelineModel.load(model_folder).transform(posts)
    language = F.element_at(F.array(*map(F.lit, LANGUAGES)), F.col("prediction").cast("int") + 1)
    return guessed.select("post_id", "lang", language.alias("guessed_lang"))


def report_right_guesses(guesses: DataFrame) -> DataFrame:
    """For each language: how many held-out posts it has, and the share of them that was guessed right."""
    right = F.avg((F.col("lang") == F.col("guessed_lang")).cast("int"))
    known = guesses.where(is_held_out() & F.col("lang").isin(*LANGUAGES))
    return known.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), right.alias("right_share"))
