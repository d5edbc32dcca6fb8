"""Per-batch sinks for ``foreachBatch``: idempotent folders, status markers, fan-out.

A micro-batch that is replayed after a failure carries the same batch id, so
each sink writes to a folder named by that id and overwrites it: the replay
replaces its own output instead of adding a second copy. Progress is committed
to the checkpoint only after ``foreachBatch`` returns, and an exception fails the
query rather than skipping the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from feedmetrics.sinks.files import overwrite_csv

IDLE_NOTICE = "no event arrived"
STATUS_SCHEMA = T.StructType([T.StructField("message", T.StringType(), True)])

BatchFunction = Callable[[DataFrame, int], None]


def batch_folder(root: str, batch_id: int, prefix: str = "batch_id=", suffix: str = "") -> str:
    return f"{root.rstrip('/')}/{prefix}{batch_id}{suffix}"


def write_idle_marker(spark: SparkSession, status_folder: str, notice: str = IDLE_NOTICE) -> None:
    """Replace the status folder with one headerless CSV row saying no event arrived."""
    overwrite_csv(spark.createDataFrame([(notice,)], STATUS_SCHEMA), status_folder, single_file=True)


def read_status(spark: SparkSession, status_folder: str) -> DataFrame:
    return spark.read.schema(STATUS_SCHEMA).option("header", False).csv(status_folder)


def consumed_rows(query: StreamingQuery) -> int:
    """Input rows over the progress reports the query still holds."""
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def read_once(write: BatchFunction) -> BatchFunction:
    """Persist the batch while ``write`` runs, so its several actions read the source once.

    Without it, every action on a micro-batch (an emptiness test, a preview, each
    sink) re-runs the batch's plan, stateful steps included.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def fan_out(*writers: BatchFunction) -> BatchFunction:
    """One batch function that reads the batch once and hands it to several sinks."""

    def run(batch: DataFrame, batch_id: int) -> None:
        for write in writers:
            write(batch, batch_id)

    return read_once(run)


class IdleMarkerListener(StreamingQueryListener):
    """Writes the idle marker when a running query's triggers stop finding new messages.

    For continuous runs, where ``foreachBatch`` is not called without input. The
    marker is written once per idle spell: again only after input has arrived in
    between. Events of other queries, and events after the query ends, are ignored.
    Register with ``spark.streams.addListener``.
    """

    def __init__(self, spark: SparkSession, status_folder: str, query_id: str):
        self.spark = spark
        self.status_folder = status_folder
        self.query_id = str(query_id)
        self.marked = False
        self.ended = False

    def onQueryStarted(self, event) -> None:
        return None

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if str(progress.id) == self.query_id and progress.numInputRows > 0:
            self.marked = False

    def onQueryIdle(self, event) -> None:
        if str(event.id) == self.query_id and not self.marked and not self.ended:
            write_idle_marker(self.spark, self.status_folder)
            self.marked = True

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.ended = True
