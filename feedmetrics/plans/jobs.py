"""Batch jobs from input folders to output tables.

Each job takes its input and output locations as arguments, writes its result
by replacing the output folder (so a rerun over the same input leaves the same
table), and has a reader that returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmetrics.functions.columns import utc_day
from feedmetrics.functions.schemas import ENGAGEMENT_SCHEMA, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from feedmetrics.operators import engagement, orders, retail, text
from feedmetrics.operators.messages import unseen_messages
from feedmetrics.sources.topics import path_exists
from feedmetrics.sinks.files import write_table, write_text
from feedmetrics.sources.files import read_csv_text, read_text_lines, read_tsv_text

# The day a daily retail file covers, taken from its name (yyyy-MM-dd.csv).
_FILE_DAY = r"(\d{4}-\d{2}-\d{2})\.csv$"


def retail_lines_with_day(spark: SparkSession, input_folder: str, multi_line: bool = False) -> DataFrame:
    """Every daily retail CSV file of a folder, all fields text, with the file's day."""
    lines = read_csv_text(spark, f"{input_folder.rstrip('/')}/*.csv", multi_line=multi_line)
    return lines.withColumn("file_day", F.regexp_extract(F.col("_metadata.file_name"), _FILE_DAY, 1))


def run_retail_batch_job(
    spark: SparkSession, input_folder: str, output_folder: str, now=None, multi_line: bool = False
) -> None:
    """Enrich every daily retail line and write the lines as a Parquet table partitioned by file day.

    Each input file holds one day, and a task reads splits of one file (or a few
    small files), so each task writes into one or a few day partitions: no
    shuffle is needed to keep the number of output files in check. ``multi_line`` reads quoted
    line breaks as part of a field, at the price of one task per file.
    """
    lines = retail_lines_with_day(spark, input_folder, multi_line)
    enriched = retail.retail_enrich(lines, now, keep=["file_day"])
    write_table(enriched, output_folder, partition_by=["file_day"])


def run_stock_check_job(
    spark: SparkSession, lines: DataFrame, stock_items: DataFrame, output_folder: str, report_folder: str, now=None
) -> None:
    """Write the checked retail lines as a table, and a report of the codes that the item list lacks."""
    write_table(retail.retail_stock_check(lines, stock_items, now), output_folder)
    write_table(retail.unknown_codes(read_table_folder(spark, output_folder)), report_folder)


RETAIL_JOB_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.IntegerType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("constant_value", T.IntegerType()),
        T.StructField("order_key", T.StringType()),
        T.StructField("line_total", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("flat_discount", T.IntegerType()),
        T.StructField("net_total", T.DoubleType()),
        T.StructField("tier_discount", T.IntegerType()),
        T.StructField("file_day", T.StringType()),
    ]
)


def read_retail_job_output(spark: SparkSession, output_folder: str) -> DataFrame:
    """The enriched lines table; file_day stays text rather than an inferred date."""
    return spark.read.schema(RETAIL_JOB_SCHEMA).parquet(output_folder)


def run_order_lines_job(
    spark: SparkSession, order_lines_path: str, shop_orders_path: str, products_path: str, output_folder: str
) -> None:
    """Join tab-separated order lines to their orders and products and write the joined lines."""
    joined = orders.join_three_way(
        read_tsv_text(spark, order_lines_path),
        read_tsv_text(spark, shop_orders_path),
        read_tsv_text(spark, products_path),
    )
    write_table(joined, output_folder)


def read_table_folder(spark: SparkSession, output_folder: str) -> DataFrame:
    return spark.read.parquet(output_folder)


def run_word_count_job(spark: SparkSession, input_glob: str, output_folder: str) -> None:
    """Count the space-separated words of every line of the matching files and save them as text.

    Each saved line is the word, a tab and its count. Lines never hold a line
    break, so a saved pair always fits on one line, and the count follows the
    last tab even when the word itself holds tabs.
    """
    counts = text.word_count(read_text_lines(spark, input_glob))
    write_text(counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("occurrences")).alias("value")), output_folder)


def read_word_counts(spark: SparkSession, output_folder: str) -> DataFrame:
    """Saved word counts back as (word, occurrences)."""
    saved = read_text_lines(spark, output_folder)
    pair = r"(?s)^(.*)\t(\d+)\z"
    return saved.select(
        F.regexp_extract("value", pair, 1).alias("word"),
        F.regexp_extract("value", pair, 2).cast("long").alias("occurrences"),
    )


_MESSAGE_TABLE_SCHEMA = T.StructType([*ENVELOPE_SCHEMA.fields, T.StructField("arrival_day", T.StringType())])


def upsert_messages(spark: SparkSession, incoming: DataFrame, table_folder: str) -> None:
    """Add to a Parquet message table the messages whose (topic, partition, offset) it lacks.

    The table is partitioned by UTC arrival day. Copies of a message share its arrival time, so
    only the days that the input spans are compared. Running again over the same or an
    overlapping input adds nothing, and earlier files are never rewritten.
    """
    envelopes = incoming.select(*ENVELOPE_COLUMNS)
    if path_exists(spark, table_folder):
        day = utc_day("timestamp")
        span = envelopes.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
        in_span = F.col("arrival_day").between(F.lit(span["first"]), F.lit(span["last"])) | F.col("arrival_day").isNull()
        fresh = unseen_messages(envelopes, spark.read.schema(_MESSAGE_TABLE_SCHEMA).parquet(table_folder).where(in_span))
    else:
        fresh = envelopes.distinct()
    fresh.withColumn("arrival_day", utc_day("timestamp")).write.mode("append").partitionBy("arrival_day").parquet(table_folder)


def read_message_table(spark: SparkSession, table_folder: str, arrival_days: list[str] | None = None) -> DataFrame:
    """The stored messages, of the given UTC arrival days only if there are any given."""
    # Rows without an identity are no messages; they stand for days that lost all of theirs.
    rows = spark.read.schema(_MESSAGE_TABLE_SCHEMA).parquet(table_folder).where("offset IS NOT NULL")
    if arrival_days is not None:
        rows = rows.where(F.col("arrival_day").isin(arrival_days))
    return rows.select(*ENVELOPE_COLUMNS)


def upsert_engagement(spark: SparkSession, partials: DataFrame, kpi_folder: str, batch_column: str = "batch_id") -> None:
    """Store partial figures by day, and merge anew the days that they touch.

    ``partials`` holds event_day, quarter_hour, post_count and reposted_count plus
    a batch identifier. A batch's partials replace any earlier write of the same
    batch, so merging the same partial rows again changes nothing. The merged table in
    ``<kpi_folder>/merged`` has one row per bucket; days without new figures keep their files.
    """
    written, batch_days = f"{kpi_folder}/partials", f"{kpi_folder}/batch-days"
    rows = partials.select(batch_column, *engagement.BUCKET, "post_count", "reposted_count").persist()
    try:
        days = {row.event_day for row in rows.select("event_day").distinct().collect()}
        current = rows
        listed = rows.select(batch_column, "event_day").distinct()
        batches = rows.select(batch_column).distinct()
        earlier_days: list[str | None] = []
        # The list of each batch's days is small beside the figures, so a merge doesn't read their whole history.
        known = next((folder for folder in (batch_days, written) if path_exists(spark, folder)), None)
        if known:
            earlier = spark.read.schema(listed.schema).parquet(known).join(batches, batch_column, "left_semi")
            earlier_days = [row.event_day for row in earlier.select("event_day").distinct().collect()]
            if known == written:
                listed = listed.union(spark.read.schema(listed.schema).parquet(written).distinct())
        # Listed before the figures are written, so that a run that stops in between leaves no day unknown.
        listed.coalesce(1).write.mode("append").parquet(batch_days)
        if path_exists(spark, written):
            stored = spark.read.schema(rows.schema).parquet(written)
            # A replayed batch may lack a day that it had before (posts without a time count on the
            # day of the run). A row without counts makes sure that this day is written again too.
            gone = [(day,) for day in earlier_days if day not in days]
            days.update(day for day, in gone)
            others = stored.where(F.col("event_day").isin(*days) & F.col(batch_column).isNotNull())
            current = rows.unionByName(others.join(batches, batch_column, "left_anti"))
            current = current.unionByName(spark.createDataFrame(gone, "event_day string"), allowMissingColumns=True)
        _replace_days(current, written)
    finally:
        rows.unpersist()
    touched = spark.read.schema(rows.schema).parquet(written).where(F.col("event_day").isin(*days))
    _replace_days(engagement.merge_engagement(touched), f"{kpi_folder}/merged")


def _replace_days(rows: DataFrame, folder: str) -> None:
    """Write a table partitioned by event day, replacing only the days that ``rows`` holds."""
    writer = rows.repartition("event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("event_day").parquet(folder)


def read_engagement_table(spark: SparkSession, kpi_folder: str) -> DataFrame:
    merged = spark.read.schema(ENGAGEMENT_SCHEMA).parquet(f"{kpi_folder}/merged")
    return merged.where(F.col("post_count").isNotNull()).select(*ENGAGEMENT_SCHEMA.names)


def save_message_table(spark: SparkSession, envelopes: DataFrame, table: str, path: str, buckets: int) -> None:
    """Store distinct messages as a catalog table bucketed and sorted by message identity.

    Readers of ``spark.table(table)`` then deduplicate without a shuffle: the
    bucketing already places every copy of a message in the same task. Bucketing
    by the full identity, not by (topic, partition), keeps the buckets even when
    one topic partition carries a third of the traffic.
    """
    messages = envelopes.select(*ENVELOPE_COLUMNS).distinct()
    (
        messages.write.mode("overwrite")
        .bucketBy(buckets, "topic", "partition", "offset")
        .sortBy("topic", "partition", "offset")
        .option("path", path)
        .saveAsTable(table)
    )
