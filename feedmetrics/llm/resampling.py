"""Importance resampling: draw the documents that read most like a target distribution.

The n-grams of a text are hashed into buckets. A bucket's gain says how much likelier it is among
the target's texts than among all documents; a document weighs the mean of its gains. Seeded Gumbel
noise on the weights makes the highest scores a random sample without replacement, in which a
document's chance follows its weight.

Within a batch, an open-addressed table holds each distinct n-gram once, so that the bucket is worked
out once for all its occurrences; those keep the number of their slot and gather gains by it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.shared import stored

# Letters A-Z in lower case; ASCII characters that are neither letters nor digits part words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
STRETCH = 1 << 20  # bytes of a text that are split into words at a time
GATHERED = 1 << 19  # n-grams that share a table, about


def ngrams(text: str, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """For each stretch of the text: its number of words, and the runs of 1 to ``longest`` words that end in it."""
    data, at, before = text.encode("utf-8").translate(WORD_BYTES), 0, []
    while at < len(data):
        end = data.find(b" ", at + STRETCH)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        words = before + new
        runs = list(new)
        for size in range(2, longest + 1):
            first = max(0, len(before) - size + 1)
            runs += [b" ".join(words[start : start + size]) for start in range(first, len(words) - size + 1)]
        yield len(new), runs
        before, at = words[len(words) - min(longest - 1, len(words)) :], end


class NgramTable:
    """Distinct n-grams of a batch in an open-addressed table.

    ``slots`` holds the slot of each occurrence; ``used``, ``buckets`` and ``counts`` describe the filled slots.
    Slots are found by the n-gram's xxhash64; its bytes are compared as well, so a shared hash mixes up nothing.
    """

    def __init__(self, grams: list[bytes], buckets: int) -> None:
        size = 1 << (2 * len(grams)).bit_length()
        text = np.empty(len(grams), object)
        text[:] = grams
        keys = np.fromiter(map(xxhash.xxh64_intdigest, grams), np.uint64, len(grams))
        holder = np.full(size, -1)  # the occurrence that a slot's n-gram comes from
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        seeking = np.arange(len(grams))
        while len(seeking):
            at = self.slots[seeking]
            free = holder[at] < 0
            holder[at[free]] = seeking[free]  # the last one to claim a slot keeps it; equal n-grams meet there
            found = holder[at]
            same = keys[found] == keys[seeking]
            same[same] = text[found[same]] == text[seeking[same]]
            seeking = seeking[~same]
            self.slots[seeking] = (self.slots[seeking] + 1) & (size - 1)
        self.used = np.flatnonzero(holder >= 0)
        self.counts = np.bincount(self.slots, minlength=size)[self.used]
        distinct = text[holder[self.used]]
        self.buckets = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % buckets
        self.size = size

    def gather(self, gains: np.ndarray) -> np.ndarray:
        """The gain of each occurrence."""
        by_slot = np.zeros(self.size, np.int64)
        by_slot[self.used] = gains[self.buckets]
        return by_slot[self.slots]


def _gathered(texts: pd.Series, longest: int) -> Iterator[tuple[list[bytes], list[int], list[int], list[int]]]:
    """N-grams of several texts or parts of one: (n-grams, numbers of the texts, their n-grams, their words)."""
    grams, owners, sizes, words = [], [], [], []
    for number, text in enumerate(texts):
        for n_words, runs in ngrams(text or "", longest):
            grams += runs
            owners.append(number)
            sizes.append(len(runs))
            words.append(n_words)
            if len(grams) >= GATHERED:
                yield grams, owners, sizes, words
                grams, owners, sizes, words = [], [], [], []
    if grams:
        yield grams, owners, sizes, words


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many n-grams of the ``text`` column fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for grams, *_ in _gathered(batch["text"], longest):
                table = NgramTable(grams, buckets)
                np.add.at(total, table.buckets, table.counts)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    found = texts.select("text").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = found.toArrow()  # one row for each bucket at most
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over that in the source, one added to each count."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratios = [((t + 1.0) * (all_source + size)) / ((s + 1.0) * (all_target + size)) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(rows: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(id, n_words, n_features, weight) of each (id, text)."""
    shared = rows.sparkSession.sparkContext.broadcast(gains)  # a number for each bucket

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, len(batch)), np.int64)
            for grams, owners, sizes, words in _gathered(batch["text"], longest):
                sums = np.concatenate(([0], np.cumsum(NgramTable(grams, len(shared.value)).gather(shared.value))))
                ends = np.cumsum(sizes)
                np.add.at(total, owners, sums[ends] - sums[ends - sizes])
                np.add.at(n_features, owners, sizes)
                np.add.at(n_words, owners, words)
            weight = total // np.maximum(n_features, 1)
            yield pd.DataFrame({"id": batch["id"], "n_words": n_words, "n_features": n_features, "weight": weight})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(weighed, f"id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, row_id: Column) -> Column:
    """1000 times a Gumbel variable, rounded down, that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(row_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def score_documents(
    documents: DataFrame, target: DataFrame, seed: int, percent: int = 10, least_words: int = 20,
    longest: int = 1, buckets: int = 10_000, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``doc_id``, n_words, n_features, weight, score, rank) of every row of ``documents``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those of the
    highest scores, ties going to the smaller id. ``rank`` counts them from 1 and is null for all others.
    ``target`` holds texts of the wanted distribution under the same column name. Null and empty
    texts have no n-grams and weigh 0; an empty target only evens out the buckets. Rows that repeat an id get the
    same noise and are drawn one by one; other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows, buckets, longest), bucket_counts(target.select(F.col(text).alias("text")), buckets, longest))
    score = (F.col("weight") + gumbel_noise(seed, F.col("id"))).alias("score")
    scored = stored(weigh_documents(rows, gains, longest).select("*", score), "resampling-scores")

    # Scores are whole numbers of a narrow range: below 23,000 for the noise, about as much for the weights.
    long_enough = F.col("n_words") >= least_words
    counts = scored.where(long_enough).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    to_draw = percent * int(counts["count"].sum()) // 100
    counts["higher"] = counts["count"].cumsum() - counts["count"]
    drawn = counts.loc[counts["higher"] < to_draw, ["score", "higher"]]
    least = int(drawn["score"].min()) if len(drawn) else None
    candidate = long_enough & (F.col("score") >= least) if len(drawn) else F.lit(False)

    higher = scored.sparkSession.createDataFrame(drawn, "score long, higher long")
    within = F.expr("row_number() OVER (PARTITION BY score ORDER BY id, n_features, weight)")
    ranked = scored.where(candidate).join(F.broadcast(higher), "score").withColumn("rank", F.col("higher") + within)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= to_draw, F.col("rank")))
    names = [F.col("id").alias(doc_id), "n_words", "n_features", "weight", "score"]
    others = scored.where(~candidate).select(*names, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*names, F.col("rank").cast("long")).union(others)


def resample_documents(documents: DataFrame, target: DataFrame, seed: int, doc_id: str = "doc_id", **settings) -> DataFrame:
    """The drawn rows of ``documents``, whole, by the settings of ``score_documents``; ids must be unique."""
    drawn = score_documents(documents, target, seed, doc_id=doc_id, **settings).where("rank IS NOT NULL")
    return documents.join(drawn.select(doc_id), doc_id, "left_semi")
