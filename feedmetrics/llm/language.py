"""Language identification with a string kernel, landmarks and kernel ridge regression.

Two texts are as similar as the share of character n-grams, of several lengths at once, that
are present in both. A few hundred landmark texts approximate this kernel (Nyström), and one
ridge regression per language separates it from the rest. The kernel is a normalised inner
product of presence vectors, so landmarks and regression fold into one matrix: a batch of
texts is scored by a single product with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.llm.words import mixed

LENGTHS = (1, 2, 3, 4)
GRAM_BITS = 14  # n-grams are told apart by this much of their hash
LANGUAGES = 200  # at most so many languages are learned, the most frequent ones
TEXTS_PER_LANGUAGE = 1000  # at most so many texts of each language are learned from
LANDMARKS_PER_LANGUAGE = 100
RIDGE = 1e-2
BATCH = 256  # texts scored by one matrix product
STRETCH = 1 << 20  # characters looked at together

UNKNOWN = "und"
RESULT = "lang string, score double"


class GramFinder:
    """Which n-grams of letters a text holds; anything between words counts as one space."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def __call__(self, text: str) -> np.ndarray | None:
        """A presence vector of 2**GRAM_BITS zeros and ones, or None for a text without a letter."""
        present, any_letter = np.zeros(1 << GRAM_BITS, np.uint8), False
        for at in range(0, len(text), STRETCH):
            stretch = text[max(0, at - max(LENGTHS)) : at + STRETCH].lower()
            codes = np.frombuffer(f" {stretch} ".encode("utf-32-le", "replace"), "<u4")
            is_letter = self.letter[codes]
            any_letter |= bool(is_letter.any())
            kept = is_letter | np.concatenate(([True], is_letter[:-1]))
            codes = np.where(is_letter, codes, 32)[kept].astype(np.uint64)
            grams = np.zeros(len(codes), np.uint64)
            for length in range(1, max(LENGTHS) + 1):
                if length > len(codes):
                    break
                grams = grams[: len(codes) - length + 1] * np.uint64(0x100000001B3) + codes[length - 1 :] + np.uint64(1)
                if length in LENGTHS:
                    present[mixed(grams) >> np.uint64(64 - GRAM_BITS)] = 1
        return present if any_letter else None


def _unit(present: np.ndarray) -> np.ndarray:
    """Presence vectors of length one: their inner products are the kernel."""
    present = present.astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit_languages(present: np.ndarray, languages: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The languages, and the matrix that scores unit presence vectors for each of them."""
    names = sorted(set(languages))
    texts = _unit(present)
    landmarks = np.concatenate([np.flatnonzero(languages == name)[:LANDMARKS_PER_LANGUAGE] for name in names])
    kernel = (texts[landmarks] @ texts[landmarks].T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel)
    root = vectors / np.sqrt(np.maximum(values, 1e-6))  # features whose products give the kernel back
    mapped = (texts @ texts[landmarks].T) @ root
    targets = np.where(languages[:, None] == np.array(names)[None, :], 1.0, -1.0)
    ridge = RIDGE * len(texts) / len(landmarks) * np.eye(len(landmarks))
    solution = np.linalg.solve(mapped.T @ mapped + ridge, mapped.T @ targets)
    return names, (texts[landmarks].T @ (root @ solution)).astype(np.float32)


def fit_language_identifier(
    labelled: DataFrame, row_id: str = "doc_id", text: str = "text", language: str = "lang"
) -> Callable[[Column], Column]:
    """Learn from texts of known language and return a function from a text column to a struct
    (lang, score).

    At most TEXTS_PER_LANGUAGE texts of each of the LANGUAGES most frequent languages are used, chosen
    by a hash of their id; rows without text or language, and texts without a letter, teach nothing. ``lang`` is a
    learned language, or ``und`` with score 0 for a text that is null or has no letter, and for
    every text when nothing was learned. ``score`` (0 to 1) is the regression's value for it.
    """
    spark = labelled.sparkSession
    rows = labelled.select(
        F.col(row_id).alias("id"), F.col(text).alias("text"), F.col(language).cast("string").alias("lang")
    ).where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    # A language's smallest hashes are chosen. A threshold that about twice as many rows pass keeps the rest of a
    # frequent language from being sorted.
    counts = F.broadcast(rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES))
    place = F.xxhash64("id") / 2.0**64 + 0.5
    few = rows.select("id", "lang").join(counts, "lang").where(place * F.col("count") <= 2 * TEXTS_PER_LANGUAGE)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = few.select("id", "lang", turn.alias("turn")).where(F.col("turn") <= TEXTS_PER_LANGUAGE)

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = GramFinder()
        for texts in batches:
            found = (finder(text) for text in texts)
            yield pd.Series([None if one is None else np.packbits(one).tobytes() for one in found], dtype=object)

    # At most LANGUAGES * TEXTS_PER_LANGUAGE ids go to all tasks, and no text is moved. The driver gets 2 KB a text,
    # whatever its length; a filter on the n-grams in Spark would have them worked out for all texts.
    learned = rows.join(F.broadcast(chosen.drop("turn")), ["id", "lang"], "left_semi").select("lang", grams("text").alias("grams"))
    sample = learned.toPandas().dropna()
    names, matrix = [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    if len(sample):
        present = np.stack([np.unpackbits(np.frombuffer(one, np.uint8)) for one in sample["grams"]])
        names, matrix = fit_languages(present, sample["lang"].to_numpy(str))
    model = spark.sparkContext.broadcast((names, matrix))

    @F.pandas_udf(RESULT)
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder, (names, matrix) = GramFinder(), model.value
        for texts in batches:
            languages, scores = [], []
            for at in range(0, len(texts), BATCH):
                found = [finder(text or "") for text in texts.iloc[at : at + BATCH]]
                known = [one is not None and bool(names) for one in found]
                values = iter(_unit(np.stack([one for one in found if one is not None])) @ matrix if any(known) else ())
                for is_known in known:
                    value = next(values) if is_known else None
                    languages.append(names[int(value.argmax())] if is_known else UNKNOWN)
                    scores.append(float(np.clip((value.max() + 1) / 2, 0, 1)) if is_known else 0.0)
            yield pd.DataFrame({"lang": languages, "score": scores})

    return identified
