"""Near-duplicate documents through HyperMinHash sketches.

A document is the set of its distinct word shingles. One hash of each shingle serves twice: its
leading bits choose one of 256 buckets, and each bucket keeps the smallest of the rest, not
whole but as its count of leading zeros and a few bits after them (16 bits in all). Documents
that agree in all registers of a band are candidates. The share of equal registers, less the
equalities that such short registers produce by chance, estimates their similarity; pairs
clearly below the threshold are dropped, and the others are confirmed on their full sets.

Groups of copies may be huge, so their pairs are never listed. Equal sets count as one. In each
band group, the member that shares most groups with others, and so stands nearest to the middle
of its family, is compared with all the rest. Only members that this leaves outside of the
group's largest component are compared with the others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.components import connected_components
from feedmetrics.llm.shared import repeated_ids, sifted, stored, with_row_ids
from feedmetrics.llm.words import WordHasher, mixed

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
BUCKET_BITS, MANTISSA_BITS = 8, 10
BUCKETS = 1 << BUCKET_BITS
# Two sets of similarity 0.8 agree in no band with a probability of 3 in a million.
BAND_REGISTERS = 6
BANDS = BUCKETS // BAND_REGISTERS
# Registers of different shingles are equal if both zeros (0.3) and mantissas agree.
CHANCE = 0.3 / (1 << MANTISSA_BITS)
# An estimate from 256 registers is off by this much in fewer than one in a million cases.
ESTIMATE_MARGIN = 0.12
BLOCK_SHINGLES = 250_000  # about so many shingles of a band group's members are compared at a time

_REST = np.uint64((1 << (64 - BUCKET_BITS)) - 1)
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
# Where an empty bucket looks for a value: all buckets, in an order of its own.
_BORROW = np.stack([np.random.default_rng(bucket).permutation(BUCKETS) for bucket in range(BUCKETS)])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, in order, of all runs of ``size`` words, or of the whole text if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + words[at : len(words) - size + 1 + at])
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: for each bucket, leading zeros and mantissa of its least value."""
    first = np.searchsorted(hashes, _STARTS)
    used = np.append(first[1:], len(hashes)) > first
    least = (hashes[np.minimum(first, len(hashes) - 1)] & _REST).astype(np.float64)
    fraction, exponent = np.frexp(least)
    mantissa = np.maximum((2 * fraction - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    found = ((64 - BUCKET_BITS - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    empty = np.flatnonzero(~used)
    found[empty] = found[_BORROW[empty, used[_BORROW[empty]].argmax(axis=1)]]
    return found


def bands(sketches: np.ndarray) -> np.ndarray:
    """One key for each sketch and band."""
    parts = sketches[:, : BANDS * BAND_REGISTERS].reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for at in range(BAND_REGISTERS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, at])
    return keys.view(np.int64)


def estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of sketches, corrected for registers that are equal by chance."""
    return ((left == right).mean(axis=-1) - CHANCE) / (1 - CHANCE)


def _matrix(sketches: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, BUCKETS)


def _signed(value: np.uint64) -> int:
    return int(np.int64(value.view(np.int64)))


def sketch_documents(rows: DataFrame, words: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers) of each (id, text); set_a and set_b name the set."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            found = []
            for text in batch["text"]:
                hashes = shingles(hasher(text or ""), words)
                names = (_signed(hashes.sum(dtype=np.uint64)), _signed(mixed(hashes).sum(dtype=np.uint64)))
                found.append((len(hashes), *names, registers(hashes).tobytes() if len(hashes) else None))
            yield pd.DataFrame(found, columns=["n_shingles", "set_a", "set_b", "registers"]).assign(id=batch["id"].to_numpy())

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(sketched, f"id {kind}, n_shingles long, set_a long, set_b long, registers binary")


def _band_rows(sets: DataFrame) -> DataFrame:
    """(band, id) for each of a set's bands."""

    def banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = bands(_matrix(batch["registers"]))
                yield pd.DataFrame({"band": keys.reshape(-1), "id": np.repeat(batch["id"].to_numpy(), BANDS)})

    return sets.select("id", "registers").mapInPandas(banded, f"band long, id {sets.schema['id'].dataType.simpleString()}")


def _full_sets(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, shingles) of the wanted ids, and perhaps of a few others: packed hashes in order. No text is moved."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            sets = [shingles(hasher(text or ""), words).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "shingles": sets})

    likely, _ = sifted(rows, wanted, "id")
    return likely.mapInPandas(full, f"id {rows.schema['id'].dataType.simpleString()}, shingles binary")


def similar_sets(one: bytes, other: bytes, percent: int) -> bool:
    """Whether two packed sets of hashes have a Jaccard similarity of ``percent`` / 100 or more."""
    left, right = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _confirmed(pairs: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similar_sets(*pair, percent) for pair in zip(left, right, strict=True)], dtype=bool)

    left = full_sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a"))
    right = full_sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b"))
    return pairs.join(left, "a").join(right, "b").where(similar("set_of_a", "set_of_b")).select("a", "b")


def _central_pairs(members: DataFrame, sets: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Each band group's central member, and its pairs with the others that may be similar enough."""
    popular = members.groupBy("id").agg(F.sum("size").alias("popularity"))
    centre = F.min_by("id", F.struct(-F.col("popularity"), F.col("id"))).alias("centre")
    centres = stored(members.join(popular, "id").groupBy("band").agg(centre), "centres")
    pairs = members.join(centres, "band").where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))

    @F.pandas_udf("double")
    def estimate(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(estimates(_matrix(left), _matrix(right)) if len(left) else [], dtype=float)

    left = sets.select(F.col("id").alias("a"), F.col("registers").alias("sketch_of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("registers").alias("sketch_of_b"))
    near = pairs.distinct().join(left, "a").join(right, "b").where(estimate("sketch_of_a", "sketch_of_b") >= least)
    return centres, near.select("a", "b")


def _outside_links(
    members: DataFrame, centres: DataFrame, sets: DataFrame, full_sets: DataFrame, known: DataFrame, percent: int
) -> DataFrame:
    """Links (a, b) between components, found by comparing members outside of their band group's
    largest component with those of others. One link for each two components of a block is
    enough; a set that is linked with nothing yet is a component of its own."""
    label = F.coalesce("component", "id").alias("label")
    rest = members.join(centres, "band").where("id != centre").join(known, "id", "left").select("band", "id", label)
    rest = stored(rest.join(sets.select("id", "n_shingles"), "id"), "band-rest")
    parts = rest.groupBy("band", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    mixed_groups = parts.groupBy("band").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("shingles").alias("size"), F.count("*").alias("labels")
    )
    rest = rest.join(mixed_groups.where("labels > 1").drop("labels"), "band")
    rest = rest.join(sets.select("id", "registers"), "id").join(full_sets, "id")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK_SHINGLES)).alias("block")

    def packed(rows: DataFrame, name: str) -> DataFrame:
        member = F.collect_list(F.struct("id", "label", "registers", "shingles")).alias(name)
        return rows.groupBy("band", block).agg(member).drop("block")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for band, outside, others in zip(batch["band"], batch["outside"], batch["others"], strict=True):
                labels = np.array([other["label"] for other in others])
                sketches = _matrix([other["registers"] for other in others])
                keys = bands(sketches)
                for member in outside:
                    own = _matrix([member["registers"]])
                    likeness = estimates(sketches, own)
                    near = np.flatnonzero((labels != member["label"]) & (likeness >= percent / 100 - ESTIMATE_MARGIN))
                    # A pair that shares several bands is looked at in the first of them.
                    near = near[keys[near, (keys[near] == bands(own)).argmax(axis=1)] == band]
                    joined = set()
                    for at in near[np.argsort(-likeness[near])]:
                        if labels[at] not in joined and similar_sets(member["shingles"], others[at]["shingles"], percent):
                            joined.add(labels[at])
                            links.append((member["label"], labels[at]))
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    kind = sets.schema["id"].dataType.simpleString()
    both = packed(rest.where("label != main"), "outside").join(packed(rest, "others"), "band")
    return both.mapInPandas(compared, f"a {kind}, b {kind}")


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, n_shingles, component) for every document with an id.

    Two documents are linked if the sets of their distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. A component holds all documents that links reach
    and is named by its smallest id. Words lie between ASCII white space and ignore the case of
    A-Z. A document of fewer words is one shingle; null texts and texts without a word have
    none and are linked with nothing. Rows that repeat an id are linked like different
    documents. An empty table gives no rows, and other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    repeated = repeated_ids(rows, "id")
    if repeated is None:
        return _linked_rows(rows, words, percent, unique=True)
    rows = with_row_ids(rows, repeated, "id", "text", "row")
    found = stored(_linked_rows(rows.select(F.col("row").alias("id"), "text"), words, percent, unique=False), "linked-rows")
    found = found.withColumnRenamed("id", "row").join(rows.select("row", "id").distinct(), "row")
    names = found.groupBy("component").agg(F.min("id").alias("name"))
    return found.join(names, "component").select("id", "n_shingles", F.col("name").alias("component"))


def _linked_rows(rows: DataFrame, words: int, percent: int, unique: bool) -> DataFrame:
    """``near_duplicates`` of (id, text) rows, in which an id comes once (``unique``) or again only with the same text."""
    sketches = stored(sketch_documents(rows, words), "sketches")
    filled = sketches.where("n_shingles > 0")
    sets = stored(
        filled.groupBy("set_a", "set_b").agg(
            F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.min_by("registers", "id").alias("registers")
        ),
        "sets",
    )
    in_bands = _band_rows(sets)
    groups = in_bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(in_bands.join(groups, "band"), "band-members")
    full_sets = _full_sets(rows, members.select("id"), words)
    full_sets = stored(full_sets if unique else full_sets.dropDuplicates(["id"]), "full-sets")

    centres, pairs = _central_pairs(members, sets, percent / 100 - ESTIMATE_MARGIN)
    known = stored(connected_components(_confirmed(pairs, full_sets, percent)), "components")
    joined = connected_components(_outside_links(members, centres, sets, full_sets, known, percent))

    named = sets.select("set_a", "set_b", F.col("id").alias("first")).join(known.withColumnRenamed("id", "first"), "first", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "first").alias("part"))
    named = named.join(joined.withColumnRenamed("id", "part"), "part", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "part").alias("component"))
    linked = filled.join(named, ["set_a", "set_b"]).select("id", "n_shingles", "component")
    return linked.union(sketches.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component")))
