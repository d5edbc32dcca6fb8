"""Storage that every executor can read, for results a job needs more than once."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below the session's checkpoint folder (``spark.checkpoint.dir``).

    Only a single-machine session (``local[...]``) may leave that setting out; it
    then gets a temporary folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedmetrics-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and return it read back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    if (paths := _noted.get()) is not None:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


SIEVE_BITS = 17  # a sieve has at most 2**SIEVE_BITS rows of 64 bits, whatever the number of keys


def sifted(rows: DataFrame, found: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose key may be among those of ``found``, and rows whose key surely isn't.

    A sieve of the found keys, of bounded size, goes to every task, so no row is moved. Few keys beyond the found
    ones pass as long as there are some millions of found keys at most; beyond that, ever more do.
    """
    hashed = F.xxhash64(key)
    word = F.shiftrightunsigned(hashed, 64 - SIEVE_BITS).alias("sieve_word")
    bit = F.expr(f"bit_or(shiftleft(1L, cast(xxhash64(`{key}`) & 63 AS int)))").alias("sieve_bits")
    sieve = found.groupBy(word).agg(bit)
    held = rows.withColumn("sieve_word", word).join(F.broadcast(sieve), "sieve_word", "left")
    passes = F.coalesce(F.getbit("sieve_bits", hashed.bitwiseAND(63).cast("int")), F.lit(0)) == 1
    return held.where(passes).select(rows.columns), held.where(~passes).select(rows.columns)


def look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row for a key at most; all their other columns differ.

    Few rows have a match, and rows may be large. So only rows that pass a sieve of the found keys are moved for the
    join; a false pass costs nothing else.
    """
    likely, others = sifted(rows, found, key)
    return likely.join(found.hint("merge"), key, "left").unionByName(others, allowMissingColumns=True)


def repeated_ids(rows: DataFrame, row_id: str) -> DataFrame | None:
    """Ids that several rows share, or None if there are none."""
    found = rows.where(F.col(row_id).isNotNull()).groupBy(row_id).count().where("count > 1").select(row_id)
    found = stored(found, "repeated-ids")
    return None if found.isEmpty() else found


def with_row_ids(rows: DataFrame, repeated: DataFrame | None, row_id: str, text: str, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that tells rows of another text apart: the id itself, or a hash of id and
    text where several rows share the id. Only those rows are moved."""
    if repeated is None:
        return rows.withColumn(name, F.col(row_id))
    marked = look_up(rows, repeated.withColumn("id_repeats", F.lit(True)), row_id)
    kind = rows.schema[row_id].dataType.simpleString()
    kind = "long" if kind in ("tinyint", "smallint", "int", "bigint") else kind
    hashed = F.shiftrightunsigned(F.xxhash64(row_id, text), 1).cast(kind)  # never below 0, and so rarely the smallest id
    return marked.withColumn(name, F.when(F.col("id_repeats"), hashed).otherwise(F.col(row_id).cast(kind))).drop("id_repeats")


_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def noting_stored(paths: list[str]) -> Iterator[None]:
    """Add the folders that ``stored`` writes within this block to ``paths``."""
    before = _noted.set(paths)
    try:
        yield
    finally:
        _noted.reset(before)


def remove_stored(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders noted earlier in this run, and forget them. Nothing may read them any more."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
