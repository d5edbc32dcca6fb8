"""Toxicity scores from two Kneser-Ney models of words, one of toxic and one of ordinary texts.

The models know words and their beginnings, by the number of different texts that hold them.
Absolute discounting takes one from each such count and hands it to a distribution that both
classes share, so that rare expressions get nearly the same probability from either model and
decide little. A word seen in too few texts backs off to its longest beginning that is known.
A text is scored by how much likelier its telling words are under the toxic model than under
the ordinary one, in all and divided by the text's length. A logistic curve, fitted on texts
that the models haven't counted, turns both into a score from 0 to 1.

The models grow with the texts they are learned from, so they stay a table. Texts are scored in
blocks: the distinct expressions of a block are joined with that table, and what is found comes
back to the block's texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.shared import stored
from feedmetrics.llm.words import WordHasher

# ASCII characters that are neither letters nor digits part words.
BETWEEN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())
KNOWN_FROM = 4  # texts that must hold an expression before it counts
TELLING_FROM = 3.0  # log-likelihood ratio from which a word says more than chance
CALIBRATION_SHARE = 10  # one in so many labelled texts is kept from the models to fit the curve
CALIBRATION_ROWS = 20_000  # and at most so many are used
TOXIC_FROM = 0.7
COUNTED_TOGETHER = 1 << 22  # expressions counted before they leave a task
BLOCK_BYTES = 1 << 22  # bytes of words in a block of texts
SIEVE_BITS = 18  # the sieve has 2**SIEVE_BITS numbers of 64 bits

Found = tuple[np.ndarray, np.ndarray]  # hashes of a text's beginnings, and where its words end


def _counts(labelled: DataFrame) -> DataFrame:
    """For each word or beginning: how many ordinary and how many toxic texts hold it, and the
    beginning that is one byte shorter (0 for a first byte)."""

    def summed(held: list[np.ndarray], shorter: list[np.ndarray], labels: list[int]) -> pd.DataFrame:
        expressions, first, places = np.unique(np.concatenate(held), return_index=True, return_inverse=True)
        toxic = np.bincount(places, np.repeat(labels, [len(one) for one in held]), len(expressions)).astype(np.int64)
        ordinary = np.bincount(places, minlength=len(expressions)) - toxic
        parents = np.concatenate(shorter)[first].view(np.int64)
        return pd.DataFrame({"expression": expressions.view(np.int64), "shorter": parents, "ordinary": ordinary, "toxic": toxic})

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held, shorter, labels, size = WordHasher(BETWEEN_WORDS), [], [], [], 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                hashes, ends = hasher.beginnings(text)
                before = np.concatenate((np.zeros(1, np.uint64), hashes))
                before[ends + 1] = 0
                expressions, first = np.unique(hashes, return_index=True)  # once a text, however often it occurs
                held.append(expressions)
                shorter.append(before[first])
                labels.append(label)
                size += len(held[-1])
                if size >= COUNTED_TOGETHER:
                    yield summed(held, shorter, labels)
                    held, shorter, labels, size = [], [], [], 0
        if held:
            yield summed(held, shorter, labels)

    counts = labelled.mapInPandas(counted, "expression long, shorter long, ordinary long, toxic long").groupBy("expression")
    sums = [F.sum(name).alias(name) for name in ("ordinary", "toxic")]
    return stored(counts.agg(F.min("shorter").alias("shorter"), *sums), "expressions")


def fit_weights(labelled: DataFrame) -> DataFrame:
    """(expression, weight): by how much the log-probability under the toxic model, less that under
    the ordinary one, exceeds TELLING_FROM; 0 if it doesn't.

    Expressions in too few texts are left out, and so are those that weigh the same as their
    beginning, since words back off to that. A beginning is in as many texts or more.
    """
    counts = _counts(labelled)
    classes = sum((F.col(name) > 0).cast("int") for name in ("ordinary", "toxic"))  # the shared count of an expression
    sums = {"classes": F.sum(classes)}
    for name in ("ordinary", "toxic"):
        sums |= {name: F.sum(name), f"{name}_given": F.sum(F.least(F.col(name), F.lit(1)))}
    total = counts.agg(*[F.greatest(F.coalesce(value, F.lit(1)), F.lit(1)).alias(name) for name, value in sums.items()]).first()

    def log_probability(name: str) -> Column:
        kept = F.greatest(F.col(name) - 1, F.lit(0))
        return F.log((kept + total[f"{name}_given"] * classes / total["classes"]) / total[name])

    weight = F.greatest(log_probability("toxic") - log_probability("ordinary") - TELLING_FROM, F.lit(0.0)).alias("weight")
    known = counts.where(F.col("ordinary") + F.col("toxic") >= KNOWN_FROM).select("expression", "shorter", weight)
    telling = known.where("weight > 0").select(F.col("expression").alias("shorter"), F.col("weight").alias("inherited"))
    changed = known.join(telling, "shorter", "left").where(F.col("weight") != F.coalesce("inherited", F.lit(0.0)))
    return stored(changed.select("expression", "weight"), "weights")


def fit_sieve(weights: DataFrame) -> np.ndarray:
    """A bit for each expression with a weight, by part of its hash. It spares the join most others;
    those that share a bit with a weighted one are told apart by the join."""
    number = F.shiftrightunsigned("expression", 64 - SIEVE_BITS).alias("number")
    bits = F.expr("bit_or(shiftleft(1L, cast(expression & 63 AS int)))").alias("bits")
    found = weights.groupBy(number).agg(bits).toArrow()
    sieve = np.zeros(1 << SIEVE_BITS, np.uint64)
    sieve[found["number"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return sieve


def pack_words(texts: list[Found], sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct expressions of some texts that pass the sieve; for each of them the place of its
    longest beginning among them; and for each word of the texts the place of the longest
    expression it starts with. Places are -1 where there is none."""
    hashes = np.concatenate([found for found, _ in texts])
    before = np.cumsum([0, *(len(found) for found, _ in texts)])
    ends = np.concatenate([last + at for (_, last), at in zip(texts, before, strict=False)])
    starts = np.concatenate(([0], ends + 1))[: len(ends)]
    _, first, word = np.unique(hashes[ends], return_index=True, return_inverse=True)
    lengths = (ends - starts + 1)[first]
    owner = np.repeat(np.arange(len(first)), lengths)
    own = hashes[np.arange(len(owner)) + (starts[first] - np.cumsum(lengths) + lengths)[owner]]
    passed = (sieve[own >> np.uint64(64 - SIEVE_BITS)] >> (own & np.uint64(63))) & np.uint64(1) == 1
    owner = owner[passed]
    expressions, places = np.unique(own[passed], return_inverse=True)
    shorter, longest = np.full(len(expressions), -1, np.int32), np.full(len(first), -1, np.int32)
    inside = owner[1:] == owner[:-1]
    shorter[places[1:][inside]] = places[:-1][inside]
    is_last = np.append(~inside, True)[: len(owner)]
    longest[owner[is_last]] = places[is_last]
    return expressions, shorter, longest[word]


def word_weights(shorter: np.ndarray, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each expression, or else of its longest beginning that has one; 0 at place -1."""
    found = np.full(len(shorter) + 1, np.nan)
    found[places], found[-1] = weights, 0
    at = np.arange(len(found))
    while len(unknown := np.flatnonzero(np.isnan(found[at]))):
        at[unknown] = shorter[at[unknown]]
    return found[at]


def _squeezed(words: np.ndarray, sizes: np.ndarray) -> bytes:
    """Places of words, ordered within each text, as their differences: far smaller than the text."""
    in_order = np.sort((np.repeat(np.arange(len(sizes)), sizes) << 32) + words + 1) & 0xFFFFFFFF
    steps = np.diff(in_order.astype(np.uint32), prepend=np.uint32(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unsqueezed(data: bytes) -> np.ndarray:
    steps = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
    return np.cumsum(steps, dtype=np.uint32).astype(np.int64) - 1


def text_features(weights: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text, what telling words add to the log-likelihood ratio, per word and in all, as logarithms."""
    total = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[words], len(sizes))
    return np.column_stack([np.log(total / np.maximum(1, sizes) + 1e-3), np.log1p(total)])


def find_features(texts: DataFrame, weights: DataFrame, sieve: np.ndarray) -> DataFrame:
    """(id, per_word, in_all) of each (id, text).

    The texts are read twice and must come in the same order both times, as they do from storage;
    otherwise the job fails.
    """
    kind, shared = texts.schema["id"].dataType.simpleString(), texts.sparkSession.sparkContext.broadcast(sieve)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        """(block, ids, words in each text, what pack_words finds)"""
        hasher, ids, found, size, number = WordHasher(BETWEEN_WORDS), [], [], 0, 0

        def block() -> tuple:
            sizes = np.array([len(ends) for _, ends in found])
            packed = pack_words(found, shared.value)
            name = xxhash.xxh3_64_intdigest(packed[2].tobytes(), seed=(TaskContext.get().partitionId() << 32) + number)
            return name - 2**63, ids, sizes, packed

        for batch in batches:
            for one, text in zip(batch["id"], batch["text"], strict=True):
                ids.append(one)
                found.append(hasher.beginnings(text or ""))
                size += len(found[-1][0]) + 1
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, found, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _, _, (expressions, _, _) in blocks(batches):
            yield pd.DataFrame({"block": block, "place": np.arange(len(expressions)), "expression": expressions.view(np.int64)})

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, ids, sizes, (_, shorter, words) in blocks(batches):
            row = (block, ids, sizes, zlib.compress(shorter.tobytes(), 1), _squeezed(words, sizes))
            yield pd.DataFrame([row], columns=["block", "ids", "sizes", "shorter", "words"])

    def scored(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if len(rows) != 1:
            raise ValueError("the texts came in another order when they were read again: store them first")
        row = rows.iloc[0]
        shorter = np.frombuffer(zlib.decompress(row["shorter"]), np.int32)
        found = word_weights(shorter, known["place"].to_numpy(), known["weight"].to_numpy())
        features = text_features(found, _unsqueezed(row["words"]), np.asarray(row["sizes"]))
        return pd.DataFrame({"id": row["ids"], "per_word": features[:, 0], "in_all": features[:, 1]})

    known = texts.mapInPandas(asked, "block long, place int, expression long").join(weights, "expression")
    rows = texts.mapInPandas(kept, f"block long, ids array<{kind}>, sizes array<int>, shorter binary, words binary")
    both = rows.groupBy("block").cogroup(known.select("block", "place", "weight").groupBy("block"))
    return both.applyInPandas(scored, f"id {kind}, per_word double, in_all double")


def fit_curve(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - p) - 1e-2 * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def score_toxicity(
    texts: DataFrame, labelled: DataFrame, row_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> DataFrame:
    """Learn from labelled texts (``toxic`` is 1 or 0; rows with another label or no text are
    ignored) and return (``row_id``, score) for every row of ``texts``, which come from storage.

    Scores lie between 0 and 1. Null and empty texts get the score of a text without evidence,
    as every text does when there are no labelled rows.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("label"))
    rows = rows.where(F.col("text").isNotNull() & F.col("label").isin(0, 1))
    rows = stored(rows, "labelled-texts")
    part = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE))  # copies fall into the same part
    weights = fit_weights(rows.where(part != 0))
    sieve = fit_sieve(weights)

    held = find_features(rows.where(part == 0).select(F.col("label").alias("id"), "text"), weights, sieve)
    held = held.limit(CALIBRATION_ROWS).toArrow().to_pandas()
    if held["id"].nunique() == 2:
        curve = fit_curve(held[["per_word", "in_all"]].to_numpy(), held["id"].to_numpy(float)).tolist()
    else:
        curve = [0.0, 1.0, -1.0]  # too few labelled texts to fit: telling words alone decide
    found = find_features(texts.select(F.col(row_id).alias("id"), F.col(text).alias("text")), weights, sieve)
    score = 1 / (1 + F.exp(-(F.col("per_word") * curve[0] + F.col("in_all") * curve[1] + curve[2])))
    return found.select(F.col("id").alias(row_id), score.alias("score"))
