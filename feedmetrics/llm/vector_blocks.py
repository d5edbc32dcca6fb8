"""Vectors packed into blocks, and each query block met with each block of candidates.

A search of many queries against all vectors is a product of two matrices. The rows are
dealt into blocks, each block is packed into one row of binary columns, and a join on the
block number brings every query block to every candidate block. Tasks then multiply
matrices of a bounded size, however many vectors there are.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK_BYTES, CANDIDATE_BLOCK_BYTES = 1 << 20, 1 << 23
PACKED = "block int, ids binary, vectors binary, width int"


class BestOfQuery:
    """For each query of a block, a heap of its best ``top`` (score, candidate) pairs so far."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.heaps: list[list[tuple]] = [[] for _ in range(queries)]
        self.least = np.full(queries, -np.inf)  # what a score must reach to enter

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer one pair for each place of the three arrays; equal scores prefer the smaller id."""
        for query, score, vec_id in zip(queries.tolist(), scores.tolist(), ids.tolist(), strict=True):
            heap = self.heaps[query]
            if len(heap) < self.top:
                heapq.heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (score, -vec_id))
            if len(heap) == self.top:
                self.least[query] = heap[0][0]

    def rows(self, query_ids: np.ndarray) -> pd.DataFrame:
        found = [(q, -i, score) for q, heap in zip(query_ids.tolist(), self.heaps, strict=True) for score, i in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def largest(values: np.ndarray, top: int) -> np.ndarray:
    """The ``top``-th largest value of each row, or minus infinity where a row is shorter."""
    if values.shape[1] < top:
        return np.full(len(values), -np.inf)
    return np.partition(values, -top, axis=1)[:, -top]


def usable_vectors(table: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the rows with an id whose vector is neither null nor empty nor holds
    a null or non-finite component."""
    found = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as largest
    return found.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def pack(vectors: DataFrame, block_bytes: int, groups: int = 1, group: Column | None = None) -> tuple[DataFrame, int]:
    """One row for each block of about ``block_bytes``, and the number of blocks.

    ``group``, a number below ``groups``, keeps its vectors apart from those of other groups.
    Rows equal in id and vector count once; shorter vectors are continued with zeros.
    """
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    parts = max(1, math.ceil(n * width * 8 / block_bytes / groups))
    part = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if rows["vec_id"].duplicated().any():
            rows = rows[~rows.assign(vector=[vector.tobytes() for vector in rows["vector"]]).duplicated()]
        matrix = np.zeros((len(rows), width))
        for at, vector in enumerate(rows["vector"]):
            matrix[at, : len(vector)] = vector
        ids = rows["vec_id"].to_numpy("<i8")
        return pd.DataFrame({"block": [key[0]], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()], "width": [width]})

    block = ((group if group is not None else F.lit(0)) * parts + part).cast("int")
    return vectors.groupBy(block.alias("block")).applyInPandas(packed, PACKED), parts * groups


Block = tuple[np.ndarray, np.ndarray]  # ids, and the matrix of their vectors


def search_blocks(
    queries: DataFrame,
    candidates: tuple[DataFrame, int],
    top: int,
    search: Callable[[Block, Block, BestOfQuery], None],
    score_type: str,
) -> DataFrame:
    """The ``top`` best candidates of each query as (query_id, rank, vec_id, score), best first.

    ``search`` offers the pairs of a query block and a candidate block that can be among the
    best. Equal scores rank the smaller vec_id first.
    """
    packed, blocks = candidates

    def unpacked(ids: bytes, vectors: bytes, width: int) -> Block:
        return np.frombuffer(ids, "<i8"), np.frombuffer(vectors).reshape(-1, width)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples(index=False):
                asked = unpacked(pair.query_ids, pair.query_vectors, pair.query_width)
                offered = unpacked(pair.ids, pair.vectors, pair.width)
                width = min(pair.query_width, pair.width)  # what lies beyond meets only zeros
                best = BestOfQuery(len(asked[0]), top)
                search((asked[0], asked[1][:, :width]), (offered[0], offered[1][:, :width]), best)
                if any(best.heaps):
                    yield best.rows(asked[0])

    asked = pack(queries, QUERY_BLOCK_BYTES)[0].select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("width").alias("query_width"),
    )
    found = asked.join(packed, "block").mapInPandas(searched, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
