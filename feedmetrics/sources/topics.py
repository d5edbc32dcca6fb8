"""Message topics: subscribe, read and publish with the Kafka envelope.

Two transports share one envelope (topic, partition, offset, key, value, timestamp):

* **Kafka**, for clusters: ``brokers`` is a bootstrap list such as
  ``"k1:9092,k2:9092"``. Reads and writes use Spark's ``kafka`` source and sink;
  progress lives in the query checkpoint, never in a consumer group.
* **Folder**, for offline runs and checks: ``brokers`` is a folder URI
  (``file:/...``, ``hdfs://...``, ``s3a://...`` or an absolute path). Each topic is
  ``<root>/<topic>/<chunk>/`` holding Parquet files of envelope rows; a stream
  reads new chunks as they land. Publishing writes one chunk per batch id, so a
  replayed batch replaces its own chunk instead of duplicating it.

Only option building is exercised for Kafka here, since no broker is reachable
from the checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmetrics.functions.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, MESSAGE_ID

# Writes without a batch id are numbered from here, apart from those with one.
_FIRST_UNNUMBERED = 1 << 29
_ROWS_PER_TASK = 1 << 33
_FOLDER_PREFIXES = ("file:", "hdfs:", "s3a:", "s3:", "gs:", "abfs:", "abfss:", "wasb:", "dbfs:", "/")


@dataclass(frozen=True)
class TopicCluster:
    """Where topics live and how to reach them.

    ``security_protocol`` and ``kerberos_service_name`` map to the Kafka client's
    ``security.protocol`` and ``sasl.kerberos.service.name``; ``options`` passes
    any other ``kafka.*`` client setting through.
    """

    brokers: str
    security_protocol: str | None = None
    kerberos_service_name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_folder(self) -> bool:
        return self.brokers.startswith(_FOLDER_PREFIXES)

    @property
    def root(self) -> str:
        return self.brokers.rstrip("/")

    def topic_path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def kafka_options(self) -> dict[str, str]:
        """Client options shared by Kafka reads and writes."""
        opts = {"kafka.bootstrap.servers": self.brokers}
        if self.security_protocol:
            opts["kafka.security.protocol"] = self.security_protocol
        if self.kerberos_service_name:
            opts["kafka.sasl.kerberos.service.name"] = self.kerberos_service_name
        for key, value in self.options.items():
            opts[key if key.startswith("kafka.") else f"kafka.{key}"] = value
        return opts


def _as_envelope(frame: DataFrame) -> DataFrame:
    """Kafka rows to the text envelope: key and value cast to string."""
    return frame.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def _next_write(spark: SparkSession, topic_path: str) -> int:
    """The number after the last write without a batch id."""
    fs, pattern = _hadoop_fs(spark, f"{topic_path}/write-*")
    names = [status.getPath().getName() for status in fs.globStatus(pattern) or []]
    return max((int(name.removeprefix("write-")) for name in names), default=-1) + 1


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.mkdirs(jpath)


def read_topics(
    spark: SparkSession,
    cluster: TopicCluster,
    topics: Iterable[str],
    starting: str = "earliest",
) -> DataFrame:
    """Batch read of the named topics as envelopes; absent topics give no rows.

    Folder topics may hold replayed copies of a message; callers that need each
    message once apply ``operators.messages.distinct_messages``.
    """
    names = list(topics)
    if not cluster.is_folder:
        return _as_envelope(
            spark.read.format("kafka")
            .options(**cluster.kafka_options())
            .option("subscribe", ",".join(names))
            .option("startingOffsets", starting)
            .load()
        )
    present = [cluster.topic_path(t) for t in names if path_exists(spark, cluster.topic_path(t))]
    if not present:
        return spark.createDataFrame([], ENVELOPE_SCHEMA)
    return spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", True).parquet(*present)


def stream_topics(
    spark: SparkSession,
    cluster: TopicCluster,
    topics: Iterable[str],
    starting: str | dt.datetime = "earliest",
    max_per_trigger: int | None = None,
    replay_horizon: str = "7 days",
    deduplicate: bool = True,
) -> DataFrame:
    """Streaming envelopes of the named topics, each message once.

    Kafka delivers each offset once under a checkpoint, so its stream keeps no
    deduplication state. Folder topics may hold replayed copies of a message, so
    they are deduplicated on (topic, partition, offset). An identity is remembered
    for ``replay_horizon`` after it was read, so a copy that lands later than that
    is delivered again. Originals are never late, however old their arrival time. ``starting='latest'``
    delivers only messages that arrive after the query starts; Kafka keeps that
    position in the checkpoint, while a folder topic needs the first run's start
    time passed as ``starting`` (an aware datetime) when the query is restarted. ``max_per_trigger``
    caps offsets (Kafka) or files (folder) per micro-batch. Pass
    ``deduplicate=False`` when a later stateful step deduplicates under its own
    event-time watermark.
    """
    names = list(topics)
    if starting not in ("earliest", "latest") and not isinstance(starting, dt.datetime):
        raise ValueError("starting must be 'earliest', 'latest' or a start time")
    if isinstance(starting, dt.datetime) and not cluster.is_folder:
        raise ValueError("for Kafka, give a start time through options as startingTimestamp")
    if not cluster.is_folder:
        reader = (
            spark.readStream.format("kafka")
            .options(**cluster.kafka_options())
            .option("subscribe", ",".join(names))
            .option("startingOffsets", starting)
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return _as_envelope(reader.load())
    for name in names:
        ensure_folder(spark, cluster.topic_path(name))
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", True)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    glob = f"{cluster.root}/{{{','.join(names)}}}" if len(names) > 1 else cluster.topic_path(names[0])
    envelopes = reader.parquet(glob)
    if starting != "earliest":
        # A folder topic keeps no read position before the first batch, so
        # 'latest' means messages that arrive after the stream is defined. The
        # start is a literal: current_timestamp() would move with every batch.
        start = dt.datetime.now(dt.timezone.utc) if starting == "latest" else starting
        envelopes = envelopes.where(F.col("timestamp") > F.lit(start))
    if not deduplicate:
        return envelopes
    # The watermark follows the time of reading: topics and backfills may land in any order.
    read = envelopes.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", replay_horizon)
    return read.dropDuplicatesWithinWatermark(list(MESSAGE_ID)).drop("read_at")


def publish(
    frame: DataFrame,
    cluster: TopicCluster,
    topic: str,
    value: Column | str = "value",
    key: Column | str | None = None,
    batch_id: int | None = None,
    acks: str = "all",
) -> None:
    """Publish one message per row of ``frame`` to ``topic`` (keyless unless ``key`` is given).

    Kafka waits for ``acks`` ('all' = every in-sync replica) and is at-least-once
    on retries. The folder transport writes the batch as one chunk. An offset is made of the
    batch's number and the row's place in its task, so a replayed ``batch_id`` replaces its
    chunk and repeats its identities, and readers that saw them pass over them. Without a
    ``batch_id`` each call is a batch of its own; of two such calls at the same moment, one
    fails rather than share the other's number. Offsets have gaps between batches.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    if not cluster.is_folder:
        (
            frame.select(key_col.cast("string").alias("key"), value_col.cast("string").alias("value"))
            .write.format("kafka")
            .options(**cluster.kafka_options())
            .option("kafka.acks", acks)
            .option("topic", topic)
            .save()
        )
        return
    if batch_id is None:
        number = _next_write(frame.sparkSession, cluster.topic_path(topic))
        chunk, mode, batch = f"write-{number:012d}", "error", _FIRST_UNNUMBERED + number
    elif 0 <= batch_id < _FIRST_UNNUMBERED:
        chunk, mode, batch = f"batch-{batch_id:012d}", "overwrite", batch_id
    else:
        raise ValueError(f"batch_id must lie between 0 and {_FIRST_UNNUMBERED - 1}")
    task = F.spark_partition_id()
    row_in_task = F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)
    messages = frame.select(
        F.lit(topic).alias("topic"),
        task.alias("partition"),
        (F.lit(batch * _ROWS_PER_TASK).cast("long") + row_in_task).alias("offset"),
        key_col.cast("string").alias("key"),
        value_col.cast("string").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
    messages.select(*ENVELOPE_COLUMNS).write.mode(mode).parquet(f"{cluster.topic_path(topic)}/{chunk}")
