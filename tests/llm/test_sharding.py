"""Shards: near-equal bytes, places without gaps, and maps that change as little as possible."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from feedmetrics.llm import sharding
from tests.llm.conftest import DOCUMENTS, prose


def test_shards_are_near_equal_and_their_places_have_no_gaps(spark, workdir):
    rows = [(number, prose(number, 5 + number % 90), None, None, None) for number in range(800)]
    found = sharding.shard_documents(spark.createDataFrame(rows, DOCUMENTS), 8, f"{workdir}/maps").collect()
    held, places = defaultdict(int), defaultdict(list)
    for row in found:
        held[row.shard] += row.size
        places[row.shard].append(row.slot)
        text = rows[row.doc_id][1].encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert sorted(held) == list(range(8))
    assert max(held.values()) - min(held.values()) < 0.01 * sum(held.values()) / 8 + 400
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_a_new_shard_takes_whole_slots_and_others_stay():
    loads = {slot: (100 + slot % 7, 1) for slot in range(512)}
    old = sharding.first_map(loads, 4, slots=512)
    new = sharding.rebalance(old, loads, 5)
    moved = [slot for slot in range(512) if old.shards[slot] != new.shards[slot]]
    assert new.version == old.version + 1
    assert {new.shards[slot] for slot in moved} == {4}
    assert len(moved) == pytest.approx(512 / 5, abs=4)
    with pytest.raises(ValueError, match="not lose"):
        sharding.rebalance(new, loads, 4)


def test_a_balanced_map_stays_as_it_is():
    loads = {slot: (100, 1) for slot in range(512)}
    old = sharding.first_map(loads, 4, slots=512)
    assert sharding.rebalance(old, loads, 4).shards == old.shards


def test_maps_are_kept_by_version(spark, workdir, odd_documents):
    assert sharding.load_map(spark, f"{workdir}/maps") is None
    sharding.shard_documents(odd_documents, 3, f"{workdir}/maps", slots=64)
    again = sharding.shard_documents(odd_documents, 4, f"{workdir}/maps", slots=64).collect()
    assert {row.map_version for row in again} == {2}
    assert len(sharding.load_map(spark, f"{workdir}/maps", version=1).shards) == 64
    assert len(again) == odd_documents.count()
    assert {row.size for row in again if row.doc_id in (0, 1)} == {1}


def test_no_documents(workdir, no_documents):
    assert sharding.shard_documents(no_documents, 8, f"{workdir}/maps").count() == 0
