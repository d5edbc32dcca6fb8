"""File sinks: headerless CSV parts and plain text folders.

Writes are parallel by default: each task writes its own part. ``single_file``
asks for exactly one part, which funnels the finished rows through one writing
task and is meant for small outputs such as a KPI report or a status row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _one_part(frame: DataFrame, single_file: bool) -> DataFrame:
    # repartition, not coalesce: coalesce(1) is narrow and would run the whole
    # upstream stage (e.g. the final aggregation over every partial result) in
    # one task; repartition keeps that stage parallel and moves only the final
    # rows to the single writer.
    return frame.repartition(1) if single_file else frame


def _csv_writer(frame: DataFrame, mode: str):
    return (
        frame.write.mode(mode)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def append_csv(frame: DataFrame, folder: str, single_file: bool = False) -> None:
    """Append rows as headerless CSV parts; earlier content stays. NULL is an empty field."""
    _csv_writer(_one_part(frame, single_file), "append").csv(folder)


def overwrite_csv(frame: DataFrame, folder: str, single_file: bool = True) -> None:
    """Replace the folder's content with the rows as headerless CSV (one part by default)."""
    _csv_writer(_one_part(frame, single_file), "overwrite").csv(folder)


def write_text(frame: DataFrame, folder: str, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write a one-string-column frame as plain text, one line per row, each ending in '\\n'."""
    if len(frame.columns) != 1:
        raise ValueError("a text sink takes exactly one string column")
    _one_part(frame, single_file).write.mode(mode).text(folder)


def write_table(frame: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing an earlier one, optionally partitioned by columns.

    Overwriting the whole folder makes a rerun over the same input leave the same table.
    """
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
