"""The conversation trie against a plain walk over all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from feedmetrics.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def expected(paths):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) of every beginning."""
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    found = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(conv for conv in convs if len(paths[conv]) == len(prefix))))
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        found.append((min(convs), len(prefix), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def paths():
    chance = random.Random(4)
    found = {number: tuple(("user", chance.choice(["a", "bb", "ß"])) for _ in range(chance.randint(0, 6))) for number in range(150)}
    found |= {200 + number: (("user", "hello"), ("assistant", "hi")) for number in range(120)}  # many copies
    found |= {400 + number: (("user", "hello"), ("assistant", "hi"), ("user", str(number))) for number in range(30)}
    return found | {500: tuple(("user", "same") for _ in range(400)), 501: tuple(("user", "same") for _ in range(390))}


@pytest.mark.parametrize("block", [5, 1 << 18])
def test_trie_equals_a_plain_walk(spark, paths, monkeypatch, block):
    monkeypatch.setattr(trie, "LISTED_TOGETHER", 7)
    rows = [(conv, at or None, role, text, "x", "y") for conv, path in paths.items() for at, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(block > 5).lower())  # small blocks in several partitions
    ids = spark.createDataFrame([(conv,) for conv in paths], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found.collect()), key=str) == expected(paths)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", None), (2, None, "", ""), (None, 1, "user", "lost"), (3, 5, "user", "x"), (3, 5, "user", "x")]
    turns = spark.createDataFrame([(*row, None, None) for row in rows], TURNS)
    empty = ("", "")
    want = expected({1: (empty, ("user", "")), 2: (empty,), 3: (("user", "x"), ("user", "x"))})
    assert sorted(map(tuple, trie.prefix_trie(turns).collect()), key=str) == want
    assert trie.prefix_trie(turns.limit(0)).count() == 0
    alone = trie.prefix_trie(turns.limit(0), spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(row) for row in alone] == expected({7: ()})
