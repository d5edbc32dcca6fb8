"""Vector searches against full products of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmetrics.llm import vector_blocks
from feedmetrics.llm.nearest_vectors import nearest_vectors
from feedmetrics.llm.top_products import top_products

VECTORS = "vec_id long, embedding array<float>, score string, rank string"


def expected(ids, vectors, every, top):
    products = vectors @ vectors.T
    found = []
    for at, query in enumerate(ids):
        if query % every == 0:
            others = [(-products[at, i], other, products[at, i]) for i, other in enumerate(ids) if other != query]
            found += [(query, rank, other, score) for rank, (_, other, score) in enumerate(sorted(others)[:top], 1)]
    return found


@pytest.fixture(params=["even lengths", "spread lengths"])
def vectors(request):
    chance = np.random.default_rng(3)
    found = chance.normal(size=(700, 12)).astype(np.float32)
    found[200:260] = found[200]  # copies, and so ties
    if request.param == "spread lengths":
        found *= np.exp(chance.normal(size=(700, 1))).astype(np.float32)
    return found


@pytest.mark.parametrize("block_bytes", [1 << 23, 6000])
def test_searches_equal_full_products(spark, vectors, monkeypatch, block_bytes):
    monkeypatch.setattr("feedmetrics.llm.nearest_vectors.CANDIDATE_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("feedmetrics.llm.top_products.CANDIDATE_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK_BYTES", block_bytes)
    table = spark.createDataFrame([(i, v.tolist(), None, None) for i, v in enumerate(vectors)], VECTORS)
    ids = range(len(vectors))
    nearest = sorted(tuple(row) for row in nearest_vectors(table, F.col("vec_id") % 20 == 0).collect())
    wanted = expected(ids, vectors.astype(float), 20, 20)
    assert [row[:3] for row in nearest] == [row[:3] for row in wanted]
    assert np.allclose([row[3] for row in nearest], [row[3] for row in wanted], rtol=1e-12, atol=1e-12)
    largest = sorted(tuple(row) for row in top_products(table, F.col("vec_id") % 50 == 0).collect())
    assert largest == expected(ids, np.floor(256 * vectors.astype(float)), 50, 5)


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
        (6, [None, 1.0]), (7, [2.0]), (8, [-1.0, 5.0]), (None, [1.0, 1.0]), (8, [-1.0, 5.0]),
    ]
    table = spark.createDataFrame([(*row, None, None) for row in rows], VECTORS)
    nearest = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in nearest] == [(0, 1, 7, 2.0), (0, 2, 8, -1.0)]
    largest = top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in largest] == [(0, 1, 7, 2 * 65536), (0, 2, 3, 0), (0, 3, 8, -65536)]
    none = table.limit(0)
    assert nearest_vectors(none, F.col("vec_id") >= 0).count() == top_products(none, F.col("vec_id") >= 0).count() == 0


def test_rows_that_share_only_their_id_all_count(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (1, [3.0, 0.0]), (1, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in found] == [(1, 3.0), (1, 2.0)]


def test_products_beyond_exact_doubles(spark):
    rows = [(0, [1e6, 1.0]), (1, [1e6, 3.0]), (2, [1e6, 2.0]), (3, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products(table, F.col("vec_id") == 0).orderBy("rank").collect()
    first = 256_000_000**2
    assert [(row.vec_id, row.score) for row in found] == [(3, 2**63 - 1), (1, first + 3 * 65536), (2, first + 2 * 65536)]
