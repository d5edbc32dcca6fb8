"""Nearest neighbours by inner product through a block matrix join of int8 codes.

Each vector is rounded to 8-bit codes with a scale of its own. A product of two code blocks
gives all their inner products up to an error whose bound follows from the rounding
residuals. Only pairs whose upper bound reaches the query's current 20th-best lower bound are
computed again from the original vectors, so the bounds cost no neighbour.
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

TILE = 2048  # candidates multiplied at a time
EXACT_WIDTH = 1000  # below this, sums of code products are whole numbers that float32 holds exactly


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, the length of the coded vector and that of the rounding residual."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    scale[scale == 0] = 1
    codes = np.rint(vectors / scale).astype(np.int8)
    coded = codes * scale
    return codes, scale[:, 0], np.linalg.norm(coded, axis=1), np.linalg.norm(vectors - coded, axis=1)


def search_tile_by_tile(queries: Block, candidates: Block, best: BestOfQuery) -> None:
    query_ids, asked = queries
    exact = np.float32 if asked.shape[1] <= EXACT_WIDTH else np.float64
    codes, scale, length, residual = quantised(asked)
    for at in range(0, len(candidates[0]), TILE):
        ids, vectors = candidates[0][at : at + TILE], candidates[1][at : at + TILE]
        tile_codes, tile_scale, tile_length, tile_residual = quantised(vectors)
        product = (codes.astype(exact) @ tile_codes.astype(exact).T) * np.outer(scale, tile_scale)
        error = np.outer(residual, tile_length + tile_residual) + np.outer(length, tile_residual)
        error += 1e-12 * np.outer(length + residual, tile_length + tile_residual)  # the products' own rounding
        own = query_ids[:, None] == ids[None, :]
        low = np.where(own, -np.inf, product - error)
        needed = np.maximum(best.least, largest(low, best.top))
        rows, columns = np.nonzero((product + error >= needed[:, None]) & ~own)
        best.offer(rows, np.einsum("ij,ij->i", asked[rows], vectors[columns]), ids[columns])


def nearest_vectors(
    table: DataFrame, is_query: Column, top: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` (over vec_id) picks, the ``top`` other rows of the table
    with the largest inner product in double precision: query_id, rank, vec_id, score.

    Equal scores rank the smaller id first; with fewer candidates, all are returned. Rows
    without an id and vectors that are null, empty, all zero or hold a null or non-finite
    component take no part. A shorter vector counts as continued with zeros. Rows equal in
    id and vector count once. An empty table gives no rows, and other columns are ignored.
    """
    vectors = usable_vectors(table, vec_id, vector).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(
        vectors.where(is_query), pack(vectors, CANDIDATE_BLOCK_BYTES), top, search_tile_by_tile, "double"
    )
