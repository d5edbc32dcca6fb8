"""Readers for the batch inputs: delimited exports and plain text files.

All readers are plain ``spark.read`` scans, so they split large files across
tasks, and later projections and filters prune columns at the scan. Every
delimited field is read as text unless inference is asked for; an empty field
reads as NULL and spaces inside fields are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedmetrics.functions.columns import is_plain_number
from feedmetrics.functions.schemas import ENGAGEMENT_SCHEMA

Paths = str | Sequence[str]


def _paths(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _delimited(spark: SparkSession, sep: str, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_text(spark: SparkSession, paths: Paths, multi_line: bool = False) -> DataFrame:
    """Comma-separated files with a header row, every field as text.

    ``paths`` is a folder, a glob or a list of files (a file listed twice is
    read twice). A blank header cell becomes ``_c0``. Files after the first are
    read by column position under the first file's names. ``multi_line`` allows
    quoted values with line breaks, at the price of one task per file.
    """
    return _delimited(spark, ",", multi_line).option("inferSchema", False).csv(_paths(paths))


def read_csv_inferred(spark: SparkSession, paths: Paths, multi_line: bool = False) -> DataFrame:
    """As ``read_csv_text``, with column types inferred from all values: int, bigint, double or,
    for anything else such as dates and very large integers, string.

    Inference costs a pass over the data, and another one if it finds doubles, since Spark also takes text
    such as ``6d`` or ``0x1p3`` for one; prefer explicit casts on large inputs.
    """
    inferred = _delimited(spark, ",", multi_line).option("inferSchema", True).csv(_paths(paths)).schema
    numbers = ("int", "bigint", "double")
    columns = [f if f.dataType.simpleString() in numbers else StructField(f.name, StringType()) for f in inferred]
    doubles = [at for at, field in enumerate(columns) if field.dataType.simpleString() == "double"]
    if doubles:
        names = [f"c{at}" for at in range(len(columns))]
        texts = _delimited(spark, ",", multi_line).schema(", ".join(f"{name} string" for name in names))
        texts = texts.option("enforceSchema", True).csv(_paths(paths))
        odd = texts.agg(*[F.count_if(~is_plain_number(F.trim(names[at]))).alias(names[at]) for at in doubles]).first()
        for at in doubles:
            if odd[names[at]]:
                columns[at] = StructField(columns[at].name, StringType())
    return _delimited(spark, ",", multi_line).schema(StructType(columns)).csv(_paths(paths))


def read_tsv_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Tab-separated exports with a header row, every field as text; leading spaces and zeros kept."""
    return _delimited(spark, "\t", False).option("inferSchema", False).csv(_paths(paths))


def read_csv_stacked(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Several CSV files stacked by column position under the first file's names.

    One scan over all files gives the same bag as reading each file alone and
    unioning the results, without a plan that grows with the number of files.
    """
    files = list(paths)
    if not files:
        raise ValueError("no files to stack")
    first = read_csv_text(spark, files[0])
    return _delimited(spark, ",", False).schema(first.schema).csv(files)


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column position, keeping duplicates and the first frame's names."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(DataFrame.union, frames)


def read_text_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """One row per line (ending at \\n, \\r\\n or \\r) of every matching file, column ``value``."""
    return spark.read.text(_paths(paths))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob on any Hadoop file system, sorted by name (driver-side listing only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path) or []
    return sorted(str(s.getPath().toString()) for s in statuses if s.isFile())


def read_engagement_csv(spark: SparkSession, paths: Paths) -> DataFrame:
    """Headerless engagement CSV (a KPI folder, a glob of per-batch folders, or files) with its fixed schema."""
    return (
        spark.read.schema(ENGAGEMENT_SCHEMA)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(_paths(paths))
    )
