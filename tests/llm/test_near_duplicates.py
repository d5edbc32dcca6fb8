"""Near duplicates against a comparison of all pairs, and components of known graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedmetrics.llm import near_duplicates as nd
from feedmetrics.llm.components import connected_components
from tests.llm.conftest import DOCUMENTS, prose


def word_sets(texts, size):
    found = {}
    for number, text in texts.items():
        words = (text or "").lower().split()
        size_here = min(size, len(words))
        found[number] = {tuple(words[i : i + size_here]) for i in range(len(words) - size_here + 1)} if words else set()
    return found


def components_of(pairs, nodes):
    label = {node: node for node in nodes}
    for _ in nodes:
        for one, other in pairs:
            label[one] = label[other] = min(label[one], label[other])
    return label


def edited(text, seed, share):
    chance = random.Random(seed)
    return " ".join(f"{word}{seed}" if chance.random() < share else word for word in text.split())


@pytest.mark.parametrize("size", [2, 5])
def test_components_equal_those_of_all_pairs(spark, size):
    family = [edited(prose(1, 150), seed, 0.005 * (seed % 12)) for seed in range(90)]
    others = [edited(prose(5 + seed // 3, 3 + seed), seed, 0.03) for seed in range(90)]
    texts = dict(enumerate([*family, *others, None, "", "Word", "word", " word\t", "a b", "A b", "b a"]))
    sets = word_sets(texts, size)
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    table = spark.createDataFrame([(number, text, None, None, None) for number, text in texts.items()], DOCUMENTS)
    found = {row.id: row for row in nd.near_duplicates(table.repartition(5), words=size).collect()}
    assert {number: row.n_shingles for number, row in found.items()} == {number: len(s) for number, s in sets.items()}
    assert {number: row.component for number, row in found.items()} == components_of(links, sets)


def test_estimates_follow_the_true_similarity():
    chance = np.random.default_rng(7)
    for similarity in (0.3, 0.6, 0.8, 0.95):
        errors = []
        for _ in range(40):
            values = chance.integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2)
            shared, alone = values[: int(1000 * similarity)], values[int(1000 * similarity) :]
            one = np.unique(np.concatenate([shared, alone[::2]]))
            other = np.unique(np.concatenate([shared, alone[1::2]]))
            errors.append(nd.estimates(nd.registers(one), nd.registers(other)) - similarity)
        assert abs(np.mean(errors)) < 0.02
        assert np.max(np.abs(errors)) < nd.ESTIMATE_MARGIN


def test_odd_rows_have_a_component(odd_documents, no_documents):
    found = {row.id: row.component for row in nd.near_duplicates(odd_documents).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    assert nd.near_duplicates(no_documents).count() == 0


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)]
    rows = [*chain, *star, (3, 3), (60, 7), (200, 201), (201, 202), (202, 200)]
    random.Random(1).shuffle(rows)
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 61)} | {200: 200, 201: 200, 202: 200}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
