"""Small tables for the document and vector operations. All texts, keys and scores are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that operations use for their own results, as a caller's table might have them.
CLASHING = ["id", "score", "label", "component", "slot", "shard", "size", "epoch", "encoded", "dropped_lines", "tokens", "band"]

SYLLABLES = ["ba", "ko", "ri", "tu", "len", "mas", "dor", "vi", "sha", "pe"]


def prose(seed: int, words: int) -> str:
    """Made-up words in a random order that depends on ``seed`` alone."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, white space, copies, a repeated row, a very long text, clashing columns."""
    long = prose(1, 60_000)
    texts = [None, "", " \n\t ", "one", prose(2, 40), prose(2, 40), prose(3, 80), long, "ß 日本 😀 \x00", "x" * 50_000]
    rows = [(number, text, None if number % 3 else "en", None if number % 4 else "s", None) for number, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[4]], DOCUMENTS)
    return table.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING))


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
