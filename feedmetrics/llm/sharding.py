"""Shards of near-equal size through fixed virtual slots.

A record's hash puts it into one of thousands of virtual slots, once and for all. A small
versioned table says which shard holds which slot. Rebalancing, or adding a shard, edits
that table: whole slots move, and no record is hashed again.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """``shards[slot]`` is the shard of a virtual slot; each edit makes the next version."""

    version: int
    shards: tuple[int, ...]


def virtual_slot(*keys: Column, slots: int = VIRTUAL_SLOTS) -> Column:
    """The virtual slot of a record. Give keys that tell records apart: equal ones share a slot."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: Column, size: Column) -> dict[int, tuple[int, int]]:
    """(bytes, rows) of each used slot. The driver gets one row a slot, however many records."""
    totals = records.groupBy(slot.alias("slot")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    return {row.slot: (row.bytes, row.n) for row in totals.collect()}


def first_map(loads: dict[int, tuple[int, int]], shards: int, slots: int = VIRTUAL_SLOTS) -> SlotMap:
    """Version 1: the heaviest slots first, each to the shard with the fewest bytes so far."""
    held = [(0, shard) for shard in range(shards)]
    where = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, (0, 0))[0], s)):
        total, shard = heapq.heappop(held)
        where[slot] = shard
        # An unused slot weighs one byte, so that empty slots spread over the shards too.
        heapq.heappush(held, (total + max(1, loads.get(slot, (0, 0))[0]), shard))
    return SlotMap(1, tuple(where))


def rebalance(old: SlotMap, loads: dict[int, tuple[int, int]], shards: int, tolerance: float = 0.01) -> SlotMap:
    """The next version: slots move from the fullest to the emptiest shard until their sizes
    differ by at most ``tolerance`` of the mean, or no slot is small enough to help.

    ``shards`` may exceed the number in the old map (new shards start empty) but not fall below it.
    """
    if shards <= max(old.shards):
        raise ValueError("a map can grow but not lose shards")
    where = list(old.shards)
    weight = [loads.get(slot, (0, 0))[0] for slot in range(len(where))]
    held = [0] * shards
    for slot, shard in enumerate(where):
        held[shard] += weight[slot]
    allowed = tolerance * sum(held) / shards
    for _ in range(len(where)):
        full, empty = held.index(max(held)), held.index(min(held))
        gap = held[full] - held[empty]
        fitting = [s for s, shard in enumerate(where) if shard == full and 0 < weight[s] < gap]
        if gap <= allowed or not fitting:
            break
        moved = min(fitting, key=lambda s: (abs(gap - 2 * weight[s]), s))
        where[moved] = empty
        held[full] -= weight[moved]
        held[empty] += weight[moved]
    return SlotMap(old.version + 1, tuple(where))


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Add this version to the stored maps; a version is written once and never changed."""
    rows = [(slot, shard) for slot, shard in enumerate(slot_map.shards)]
    frame = spark.createDataFrame(rows, "virtual_slot int, shard int")
    frame.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap | None:
    """A stored version, or the latest one; None where the folder holds no map yet."""
    try:
        maps = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = version if version is not None else maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).orderBy("virtual_slot").collect()
    return SlotMap(version, tuple(row.shard for row in rows))


def place(records: DataFrame, slot_map: SlotMap, loads: dict[int, tuple[int, int]], order: list[str]) -> DataFrame:
    """Give each record (with its ``virtual_slot``) its ``shard`` and its ``slot``, the place in
    that shard counted from 0 without gaps.

    Only records of one virtual slot are numbered together; the slots before it in the
    shard add a known offset, so no task ever sees a whole shard.
    """
    next_place: dict[int, int] = {}
    layout = []
    for virtual, shard in enumerate(slot_map.shards):
        first = next_place.get(shard, 0)
        layout.append((virtual, shard, first))
        next_place[shard] = first + loads.get(virtual, (0, 0))[1]
    table = records.sparkSession.createDataFrame(layout, "virtual_slot int, shard int, first_place long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    # One row a virtual slot: always small enough to broadcast.
    return (
        records.withColumn("in_slot", in_slot)
        .join(F.broadcast(table), "virtual_slot")
        .withColumn("slot", F.col("first_place") + F.col("in_slot") - 1)
        .drop("in_slot", "first_place")
    )


def shard_documents(documents: DataFrame, shards: int, map_folder: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Put documents (doc_id, text) into ``shards`` shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text plus 1 for its end mark), text_crc32,
    virtual_slot, shard, slot and map_version. A null text counts as empty. Rows equal in
    doc_id and text share a virtual slot; each still gets its own place. An empty table
    gives no rows. Other columns are ignored.

    The latest map in ``map_folder`` is edited to balance these documents, or a first one is
    made; either way the map used is stored there as a new version.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"), slots=slots))
    loads = slot_loads(records, F.col("virtual_slot"), F.col("size"))
    known = load_map(documents.sparkSession, map_folder)
    current = rebalance(known, loads, shards) if known else first_map(loads, shards, slots)
    save_map(documents.sparkSession, current, map_folder)
    placed = place(records, current, loads, ["doc_id", "text_crc32"])
    return placed.withColumn("map_version", F.lit(current.version))
