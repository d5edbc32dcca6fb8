"""Text lines (one column ``value``): profiles, tokens and word counts.

Tokens split on the space character only, dropping trailing empty tokens, so
tabs, carriage returns, punctuation and case stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.functions.columns import space_tokens, trimmed_length


def line_profile(lines: DataFrame, keyword: str = "data") -> DataFrame:
    """Upper-cased line and its tokens, code-point length and keyword flag of the original."""
    upper = F.upper(F.col("value"))
    return lines.select(
        upper.alias("upper_text"),
        F.length("value").alias("n_chars"),
        F.col("value").contains(keyword).alias("has_keyword"),
        space_tokens(upper).alias("tokens"),
    )


def words(lines: DataFrame) -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(F.explode(space_tokens("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct token, the empty token included.

    Counting is a partial aggregate, so a token that makes up a third of all
    words is combined map-side before the shuffle.
    """
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def filter_contains(lines: DataFrame, needle: str = "data") -> DataFrame:
    """(word, 1) for every token occurrence containing ``needle``, case-sensitive."""
    return words(lines).where(F.col("word").contains(needle)).select("word", F.lit(1).alias("one"))


def line_trimmed_length(lines: DataFrame) -> DataFrame:
    """Each line with its length after stripping U+0000..U+0020 from both ends."""
    return lines.select("value", trimmed_length("value").alias("trimmed_length"))


def row_count(frame: DataFrame) -> DataFrame:
    """One row: the number of rows, as ``line_count``."""
    return frame.agg(F.count(F.lit(1)).alias("line_count"))
