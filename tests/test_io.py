"""Sources and sinks: write small made-up rows, read them back, compare."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from feedmetrics.cli import _cluster, _parser, run
from feedmetrics.functions.schemas import ENGAGEMENT_SCHEMA, ENVELOPE_SCHEMA
from feedmetrics.plans import catalog, jobs
from feedmetrics.sinks.files import append_csv, overwrite_csv, write_text
from feedmetrics.sources import files
from feedmetrics.sources.topics import TopicCluster, publish, stream_topics
from tests.conftest import tables_dir


def write_file(path: str, content: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(content)
    return path


def test_csv_blank_header_text_fields_and_positional_stacking(spark, workdir):
    a = write_file(f"{workdir}/in/2023-01-02.csv", ',InvoiceNo,UnitPrice\n12345.0,C1," 3,50"\n,500,\n')
    b = write_file(f"{workdir}/in/2023-01-03.csv", ',Other,Names\n1,2,3\n')
    frame = files.read_csv_text(spark, f"{workdir}/in")
    assert frame.columns == ["_c0", "InvoiceNo", "UnitPrice"]
    assert sorted(frame.collect(), key=str) == sorted(
        [("12345.0", "C1", " 3,50"), (None, "500", None), ("1", "2", "3")], key=str
    )
    assert files.read_csv_text(spark, [a, a]).count() == 4
    stacked = files.read_csv_stacked(spark, [a, b])
    assert stacked.columns == ["_c0", "InvoiceNo", "UnitPrice"] and stacked.count() == 3
    assert files.read_csv_inferred(spark, a).schema["_c0"].dataType.simpleString() == "double"


def test_tsv_keeps_leading_spaces_and_zeros(spark, workdir):
    write_file(f"{workdir}/lines/part.tsv", "orderid\tproductid\n 100234\t0100234\n\t7\n")
    rows = files.read_tsv_text(spark, f"{workdir}/lines").collect()
    assert [tuple(r) for r in rows] == [(" 100234", "0100234"), (None, "7")]


def test_text_sink_single_file_and_line_endings(spark, workdir):
    values = ["plain", "two\nlines", "crlf\r", "", "tab\there"]
    frame = spark.createDataFrame([(v,) for v in values], "value string")
    write_text(frame, f"{workdir}/out", single_file=True)
    parts = [f for f in os.listdir(f"{workdir}/out") if f.startswith("part-")]
    assert len(parts) == 1
    back = [r.value for r in files.read_text_lines(spark, f"{workdir}/out").collect()]
    assert sorted(back) == sorted(["plain", "two", "lines", "crlf", "", "tab\there"])


def test_csv_append_and_overwrite(spark, workdir):
    rows = spark.createDataFrame(
        [("2024-03-01", "09:00 - 09:15", 3, 1, 33.33), ("2024-03-20", None, 0, 1, None)], ENGAGEMENT_SCHEMA
    )

    def read():
        return spark.read.schema(ENGAGEMENT_SCHEMA).csv(f"{workdir}/kpi")

    append_csv(rows, f"{workdir}/kpi", single_file=True)
    append_csv(rows, f"{workdir}/kpi", single_file=True)
    assert sorted(read().collect(), key=str) == sorted(rows.collect() * 2, key=str)
    overwrite_csv(rows, f"{workdir}/kpi")
    assert sorted(read().collect(), key=str) == sorted(rows.collect(), key=str)
    assert len([f for f in os.listdir(f"{workdir}/kpi") if f.startswith("part-")]) == 1


def test_word_count_job_round_trip(spark, workdir):
    write_file(f"{workdir}/in/a.txt", "a  b  \nData data\tx\n")
    write_file(f"{workdir}/in/b.txt", "a\r\n\n")
    jobs.run_word_count_job(spark, f"{workdir}/in/*.txt", f"{workdir}/out")
    counts = {r.word: r.occurrences for r in jobs.read_word_counts(spark, f"{workdir}/out").collect()}
    assert counts == {"a": 2, "": 2, "b": 1, "Data": 1, "data\tx": 1}


def test_a_replayed_publish_is_read_once(spark, workdir):
    cluster = TopicCluster(f"{workdir}/cluster")
    texts = spark.createDataFrame([("a",), ("b",)], "value string")

    def read_new():
        writer = stream_topics(spark, cluster, ["t"]).writeStream.format("parquet").option("checkpointLocation", f"{workdir}/ck")
        writer.trigger(availableNow=True).start(f"{workdir}/out").awaitTermination()
        return sorted(row.value for row in spark.read.parquet(f"{workdir}/out").collect())

    publish(texts, cluster, "t", batch_id=0)
    assert read_new() == ["a", "b"]
    publish(texts, cluster, "t", batch_id=0)
    assert read_new() == ["a", "b"]
    publish(texts, cluster, "t")
    publish(texts, cluster, "t")
    assert read_new() == ["a", "a", "a", "b", "b", "b"]


@pytest.mark.parametrize(
    "command",
    [
        ["engagement-stream", "--output", "o", "--checkpoint", "c"],
        ["engagement-per-batch", "--output", "o", "--checkpoint", "c"],
        ["postal-consumer", "--output", "o", "--checkpoint", "c"],
        ["feed-relay", "--landing", "l", "--archive-prefix", "a", "--checkpoint", "c"],
        ["table-to-topic", "--url", "u", "--table", "t"],
        ["topic-inspect"],
    ],
)
def test_every_topic_command_reaches_secured_clusters(command):
    settings = ["--brokers", "k1:9092", "--security-protocol", "SASL_SSL", "--kerberos-service-name", "kafka"]
    assert _cluster(_parser().parse_args([*command, *settings])).kafka_options() == {
        "kafka.bootstrap.servers": "k1:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.kerberos.service.name": "kafka",
    }


def test_kafka_options(spark):
    cluster = TopicCluster("k1:9092,k2:9092", security_protocol="SASL_PLAINTEXT", kerberos_service_name="kafka")
    assert not cluster.is_folder
    assert cluster.kafka_options() == {
        "kafka.bootstrap.servers": "k1:9092,k2:9092",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.kerberos.service.name": "kafka",
    }


def test_union_by_position_keeps_first_names_and_duplicates(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "a string, b string")
    b = spark.createDataFrame([("2", "y")], "c string, d string")
    stacked = files.union_by_position([a, b])
    assert stacked.columns == ["a", "b"]
    assert sorted(tuple(r) for r in stacked.collect()) == [("1", "x"), ("1", "x"), ("2", "y")]


def test_command_line_report_and_word_count(spark, workdir):
    run(["report", "row_count", "--tables", tables_dir("sf0.001"), "--output", f"{workdir}/rows"], spark=spark)
    assert spark.read.parquet(f"{workdir}/rows").first().line_count == 250
    write_file(f"{workdir}/in/a.txt", "b a a\n")
    run(["word-count", "--input", f"{workdir}/in/*.txt", "--output", f"{workdir}/words"], spark=spark)
    assert {r.word: r.occurrences for r in jobs.read_word_counts(spark, f"{workdir}/words").collect()} == {"a": 2, "b": 1}


def test_latest_start_skips_messages_already_on_the_topic(spark, workdir):
    cluster = TopicCluster(f"{workdir}/cluster")
    publish(spark.createDataFrame([("old",)], "value string"), cluster, "t", batch_id=0)
    start = dt.datetime.now(dt.timezone.utc)
    stream = stream_topics(spark, cluster, ["t"], starting=start)
    query = (
        stream.writeStream.format("parquet").option("path", f"{workdir}/out")
        .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    publish(spark.createDataFrame([("new",)], "value string"), cluster, "t", batch_id=1)
    stream = stream_topics(spark, cluster, ["t"], starting=start)
    query = (
        stream.writeStream.format("parquet").option("path", f"{workdir}/out")
        .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert [r.value for r in spark.read.parquet(f"{workdir}/out").collect()] == ["new"]


def test_message_upsert_adds_only_unseen_identities(spark, workdir):
    stamp = dt.datetime(2024, 3, 1)
    first = spark.createDataFrame(
        [("t", 0, 1, None, "a", stamp), ("t", 0, 1, None, "a", stamp), ("t", 0, 2, "k", "b", stamp)], ENVELOPE_SCHEMA
    )
    overlapping = spark.createDataFrame([("t", 0, 2, "k", "b", stamp), ("t", 1, 2, None, "b", stamp)], ENVELOPE_SCHEMA)
    jobs.upsert_messages(spark, first, f"{workdir}/messages")
    jobs.upsert_messages(spark, first, f"{workdir}/messages")
    jobs.upsert_messages(spark, overlapping, f"{workdir}/messages")
    table = jobs.read_message_table(spark, f"{workdir}/messages")
    assert sorted((r.partition, r.offset) for r in table.collect()) == [(0, 1), (0, 2), (1, 2)]


def test_engagement_upsert_is_idempotent_per_batch(spark, workdir):
    partials = spark.createDataFrame(
        [(0, "2024-03-01", "09:00 - 09:15", 2, 1), (1, "2024-03-01", "09:00 - 09:15", 1, 0), (1, "2024-03-20", None, 0, 1)],
        "batch_id int, event_day string, quarter_hour string, post_count bigint, reposted_count bigint",
    )
    for _ in range(2):
        jobs.upsert_engagement(spark, partials, f"{workdir}/kpi")
    merged = sorted(tuple(r) for r in jobs.read_engagement_table(spark, f"{workdir}/kpi").collect())
    assert merged == sorted([("2024-03-01", "09:00 - 09:15", 3, 1, 33.33), ("2024-03-20", None, 0, 1, None)], key=str)


def test_upserts_leave_files_of_other_days_alone(spark, workdir):
    def files_of(folder):
        return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.startswith("part-")}

    def figures(batch, day, posts):
        row = [(batch, day, "09:00 - 09:15", posts, 1)]
        return spark.createDataFrame(
            row, "batch_id int, event_day string, quarter_hour string, post_count bigint, reposted_count bigint"
        )

    def merged():
        return sorted((r.event_day, r.post_count) for r in jobs.read_engagement_table(spark, f"{workdir}/kpi").collect())

    jobs.upsert_engagement(spark, figures(0, "2024-03-01", 2), f"{workdir}/kpi")
    before = files_of(f"{workdir}/kpi")
    jobs.upsert_engagement(spark, figures(1, "2024-03-02", 4), f"{workdir}/kpi")
    assert before < files_of(f"{workdir}/kpi")
    # Batch 1 again, its figures now on another day: the day before loses them.
    jobs.upsert_engagement(spark, figures(1, "2024-03-03", 4), f"{workdir}/kpi")
    assert merged() == [("2024-03-01", 2), ("2024-03-03", 4)]
    jobs.upsert_engagement(spark, figures(1, "2024-03-01", 4), f"{workdir}/kpi")
    assert merged() == [("2024-03-01", 6)]


def test_command_line_topic_inspect_reports_the_count(spark, workdir, capsys):
    cluster = TopicCluster(f"{workdir}/cluster")
    publish(spark.createDataFrame([("a",), ("b",)], "value string"), cluster, "feed-posts", batch_id=0)
    run(["topic-inspect", "--brokers", cluster.brokers, "--rows", "0"], spark=spark)
    assert "feed-posts: 2 messages" in capsys.readouterr().out


def test_command_line_report_as_csv(spark, workdir):
    run(
        ["report", "engagement_by_quarter_hour", "--tables", tables_dir("sf0.001"), "--output", f"{workdir}/kpi",
         "--now", "2024-03-15T00:00:00Z", "--format", "csv"],
        spark=spark,
    )
    back = spark.read.schema(ENGAGEMENT_SCHEMA).csv(f"{workdir}/kpi")
    expected = catalog.engagement_by_quarter_hour(spark, tables_dir("sf0.001"), "2024-03-15T00:00:00Z")
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)
    assert len([f for f in os.listdir(f"{workdir}/kpi") if f.startswith("part-")]) == 1
