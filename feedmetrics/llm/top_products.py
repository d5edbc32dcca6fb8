"""Exact search for the largest integer inner products, with vectors bucketed by length.

Vectors of similar length share a bucket. A query's current k-th best product, divided by its
own length and the bucket's greatest, is the cosine that a vector of the bucket must reach.
Above 1, the bucket is skipped. A high cosine leaves each coordinate of the vector a narrow
range around the query's, which rules out most of them; a low one only sets the length that
a vector needs. What remains is verified by its exact product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmetrics.llm.vector_blocks import (
    CANDIDATE_BLOCK_BYTES,
    BestOfQuery,
    Block,
    largest,
    pack,
    search_blocks,
    usable_vectors,
)

LENGTH_GROUPS = 8  # lengths kept apart when vectors are dealt into blocks
BUCKET = 512  # vectors of a block, in order of length, that share their thresholds
COORDINATES_FROM = 0.5  # the local cosine from which coordinates prune better than lengths
FOCUS = 3  # coordinates compared: those where the query is largest
SPARSE_BELOW = 0.02  # share of pairs left by pruning below which they are multiplied one by one
SLACK = 1e-9  # more than the rounding error of a cosine
LONG = 2**63 - 1


def _by_coordinates(asked: np.ndarray, directions: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    """Which directions can lie within the angle of ``cosine`` around each query's direction."""
    possible = np.ones((len(asked), len(directions)), bool)
    angle = np.arccos(np.clip(cosine - SLACK, -1, 1))
    for focus in np.argsort(-np.abs(asked), axis=1)[:, :FOCUS].T:
        at = np.arccos(np.clip(asked[np.arange(len(asked)), focus], -1, 1))
        low = np.where(at + angle >= np.pi, -1, np.cos(np.minimum(at + angle, np.pi))) - SLACK
        high = np.cos(np.maximum(at - angle, 0)) + SLACK
        there = directions.T[focus]
        possible &= (there >= low[:, None]) & (there <= high[:, None])
    return possible


def _products(asked: np.ndarray, bucket: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """Inner products of the possible pairs, and minus infinity for the others."""
    products = np.full(possible.shape, -np.inf)
    if possible.mean() < SPARSE_BELOW:
        rows, columns = np.nonzero(possible)
        products[rows, columns] = np.einsum("ij,ij->i", asked[rows], bucket[columns])
    else:
        columns = np.flatnonzero(possible.any(axis=0))
        products[:, columns] = np.where(possible[:, columns], asked @ bucket[columns].T, -np.inf)
    return products


def search_by_length(queries: Block, candidates: Block, best: BestOfQuery) -> None:
    query_ids, asked = queries
    lengths = np.linalg.norm(candidates[1], axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = candidates[0][order], candidates[1][order], lengths[order]
    asked_length = np.linalg.norm(asked, axis=1)
    directions = asked / np.where(asked_length == 0, 1, asked_length)[:, None]
    if np.abs(asked).max() * np.abs(vectors).max() * asked.shape[1] >= 2**53:
        # Too large for exact doubles: whole numbers of any size, without pruning.
        whole = np.vectorize(int, otypes=[object])
        products = np.clip(whole(asked) @ whole(vectors).T, -LONG, LONG)
        rows, columns = np.nonzero(query_ids[:, None] != ids[None, :])
        best.offer(rows, products[rows, columns], ids[columns])
        return
    for at in range(0, len(ids), BUCKET):
        bucket, bucket_ids, bucket_lengths = vectors[at : at + BUCKET], ids[at : at + BUCKET], lengths[at : at + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(best.least / (asked_length * bucket_lengths[0]), nan=-1, neginf=-1, posinf=2)
            needed_length = np.nan_to_num(best.least / asked_length, nan=0, neginf=0)
        # A null query or bucket makes all products 0: nothing to prune by.
        cosine[(asked_length == 0) | (bucket_lengths[0] == 0)] = -1
        for strict in (False, True):
            live = np.flatnonzero((cosine <= 1 + SLACK) & ((cosine >= COORDINATES_FROM) == strict))
            if not len(live):
                continue
            if strict:
                units = bucket / np.where(bucket_lengths == 0, 1, bucket_lengths)[:, None]
                possible = _by_coordinates(directions[live], units, cosine[live])
            else:
                long_enough = bucket_lengths[None, :] >= needed_length[live, None] * (1 - SLACK)
                possible = long_enough | (cosine[live] <= 0)[:, None]
            possible &= query_ids[live, None] != bucket_ids[None, :]
            products = _products(asked[live], bucket, possible)
            needed = np.maximum(best.least[live], largest(products, best.top))
            rows, columns = np.nonzero(possible & (products >= needed[:, None]))
            best.offer(live[rows], products[rows, columns].astype(np.int64), bucket_ids[columns])


def top_products(
    table: DataFrame, is_query: Column, top: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` (over vec_id) picks, the ``top`` other rows of the table
    with the largest inner product of vectors whose components are floor(scale * x):
    query_id, rank, vec_id, score.

    Equal scores rank the smaller id first; with fewer candidates, all are returned. Rows
    without an id and vectors that are null, empty or hold a null or non-finite component
    take no part; zero vectors do. A shorter vector counts as continued with zeros. Products
    beyond 64 bits count as the largest or smallest such number. Rows equal in id and vector
    count once. An empty table gives no rows, and other columns are ignored.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    vectors = usable_vectors(table, vec_id, vector).withColumn("vector", whole)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    steps = [i / LENGTH_GROUPS for i in range(1, LENGTH_GROUPS)]
    bounds = vectors.agg(F.percentile_approx(length, steps)).first()[0] or []
    group = sum((F.when(length < bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    blocks = pack(vectors, CANDIDATE_BLOCK_BYTES, LENGTH_GROUPS, group)
    return search_blocks(vectors.where(is_query), blocks, top, search_by_length, "long")
