"""In how many parts a stream keeps its state.

Each batch opens and saves every part, however few of its rows go there, and every task reports on all parts.
So parts beyond what the rows call for cost time in each batch, and the reports grow with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_PART = 250_000


def state_parts(spark: SparkSession, rows: int) -> int:
    """Parts for about ``rows`` rows of state: one for each core at least, and no more than the session's shuffle partitions."""
    needed = max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PART))
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), needed)


@contextmanager
def state_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Streams first started in here keep their state in ``state_parts``; a restarted one keeps the parts of its checkpoint."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, state_parts(spark, rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
