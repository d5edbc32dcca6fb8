"""Streaming behaviour on small made-up topics and landing folders."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from types import SimpleNamespace

from feedmetrics.functions.schemas import ENVELOPE_SCHEMA, FEED_SCHEMA
from feedmetrics.operators.posts import hashtag_window_counts
from feedmetrics.plans import jobs
from feedmetrics.sources.files import read_engagement_csv
from feedmetrics.sources.topics import TopicCluster, read_topics
from feedmetrics.streaming import engagement as stream_eng
from feedmetrics.streaming import feed as stream_feed
from feedmetrics.streaming import postal as stream_postal
from feedmetrics.streaming.sinks import IdleMarkerListener, read_status
from feedmetrics.streaming.state import ROWS_PER_PART, state_parts, state_sized_for


def land_messages(spark, cluster: TopicCluster, chunk: str, posts, start_offset: int = 0, topic="feed-posts", day: int = 1):
    """Write made-up post messages as one chunk of a folder topic."""
    rows = []
    for i, (time, lang, retweets) in enumerate(posts):
        payload = json.dumps({"event_date": time, "id": f"p{start_offset + i}", "lang": lang, "retweetCount": retweets})
        rows.append((topic, 0, start_offset + i, None, payload, dt.datetime(2024, 3, day, 9, 30) + dt.timedelta(seconds=i)))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{cluster.topic_path(topic)}/{chunk}")


def read_kpis(spark, folder):
    return sorted(tuple(r) for r in read_engagement_csv(spark, f"{folder}/*").collect())


def test_per_batch_mode_splits_a_bucket_and_event_time_mode_keeps_it_whole(spark, workdir):
    cluster = TopicCluster(f"{workdir}/cluster")
    land_messages(spark, cluster, "c0", [("2024-03-01T09:01:00Z", "en", 1), ("2024-03-01T09:02:00Z", "fr", 0)])
    land_messages(spark, cluster, "c1", [("2024-03-01T09:03:00Z", "en", 0)], start_offset=2)
    stream_eng.start_engagement_per_batch(
        spark, cluster.brokers, f"{workdir}/partial", f"{workdir}/ck1", now="2024-03-20T00:00:00Z",
        available_now=True, max_per_trigger=1,
    ).awaitTermination()
    assert read_kpis(spark, f"{workdir}/partial") == [
        ("2024-03-01", "09:00 - 09:15", 1, 0, 0.0),
        ("2024-03-01", "09:00 - 09:15", 2, 1, 50.0),
    ]
    stream_eng.start_engagement_per_batch(
        spark, cluster.brokers, f"{workdir}/partial2", f"{workdir}/ck3", now="2024-03-20T00:00:00Z",
        available_now=True, max_per_trigger=1, kpi_folder=f"{workdir}/kpi-table",
    ).awaitTermination()
    merged = [tuple(r) for r in jobs.read_engagement_table(spark, f"{workdir}/kpi-table").collect()]
    assert merged == [("2024-03-01", "09:00 - 09:15", 3, 1, 33.33)]
    run = dict(
        spark=spark, brokers=cluster.brokers, output_folder=f"{workdir}/whole", checkpoint=f"{workdir}/ck2",
        watermark_delay="10 minutes", available_now=True, max_per_trigger=1,
    )
    stream_eng.start_engagement_stream(**run).awaitTermination()
    assert read_kpis(spark, f"{workdir}/whole") == []
    # Later traffic in another language moves event time past the bucket.
    land_messages(spark, cluster, "c2", [("2024-03-01T10:00:00Z", "de", 0)], start_offset=3)
    land_messages(spark, cluster, "c3", [("2024-03-01T10:01:00Z", "de", 0)], start_offset=4)
    stream_eng.start_engagement_stream(**run).awaitTermination()
    assert read_kpis(spark, f"{workdir}/whole") == [("2024-03-01", "09:00 - 09:15", 3, 1, 33.33)]
    # A post later than the watermark is dropped in event-time mode.
    land_messages(spark, cluster, "c4", [("2024-03-01T09:05:00Z", "en", 1)], start_offset=5)
    land_messages(spark, cluster, "c5", [("2024-03-01T10:02:00Z", "de", 0)], start_offset=6)
    stream_eng.start_engagement_stream(**run).awaitTermination()
    assert read_kpis(spark, f"{workdir}/whole") == [("2024-03-01", "09:00 - 09:15", 3, 1, 33.33)]


def test_an_impossible_date_closes_no_bucket(spark, workdir):
    cluster = TopicCluster(f"{workdir}/cluster")
    land_messages(spark, cluster, "c0", [("2099-01-01T00:00:00Z", "en", 1), ("2024-03-01T09:01:00Z", "en", 1)])
    land_messages(spark, cluster, "c1", [("2024-03-01T09:02:00Z", "en", 0)], start_offset=2)
    for n in range(2):
        land_messages(spark, cluster, f"c{2 + n}", [("2024-03-10T09:00:00Z", "de", 0)], start_offset=3 + n, day=10)
    stream_eng.start_engagement_stream(
        spark, cluster.brokers, f"{workdir}/kpi", f"{workdir}/checkpoint", available_now=True, max_per_trigger=1
    ).awaitTermination()
    named = ("2099-01-01", "00:00 - 00:15", 1, 1, 100.0)
    assert sorted(read_kpis(spark, f"{workdir}/kpi")) == [("2024-03-01", "09:00 - 09:15", 2, 1, 50.0), named]


def test_idle_marker_once_and_not_for_filtered_messages(spark, workdir):
    empty = TopicCluster(f"{workdir}/empty")
    for run in range(2):
        stream_eng.start_engagement_per_batch(
            spark, empty.brokers, f"{workdir}/kpi", f"{workdir}/ck-{run}", f"{workdir}/status", available_now=True
        )
    assert [r.message for r in read_status(spark, f"{workdir}/status").collect()] == ["no event arrived"]
    german = TopicCluster(f"{workdir}/german")
    land_messages(spark, german, "c0", [("2024-03-01T09:01:00Z", "de", 1)])
    stream_eng.start_engagement_per_batch(
        spark, german.brokers, f"{workdir}/kpi-de", f"{workdir}/ck-de", f"{workdir}/status-de", available_now=True
    )
    assert not os.path.exists(f"{workdir}/status-de")
    assert read_kpis(spark, f"{workdir}/kpi-de") == []


def test_failed_batch_is_replayed_without_loss_or_duplicates(spark, workdir):
    cluster = TopicCluster(f"{workdir}/cluster")
    for n in range(3):
        rows = [("postal-events", 0, n * 10 + i, None, json.dumps({"Zipcode": 75000 + i}), dt.datetime(2024, 3, 1, n))
                for i in range(3)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{cluster.topic_path('postal-events')}/c{n}")
    writer = stream_postal.postal_batch_writer(f"{workdir}/out")
    state = {"failed": False}

    def fail_once(batch, batch_id):
        writer(batch, batch_id)
        if batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("made-up failure after the write")

    for _ in range(2):
        query = stream_postal.start_postal_consumer(
            spark, cluster.brokers, f"{workdir}/out", f"{workdir}/ck", available_now=True, max_per_trigger=1,
            batch_function=fail_once,
        )
        try:
            query.awaitTermination()
        except Exception:
            assert state["failed"]
    out = spark.read.parquet(f"{workdir}/out/*")
    assert out.count() == 9 and out.select("topic", "partition", "offset").distinct().count() == 9


def land_feed(spark, folder, rows):
    """Made-up feed posts landed as one JSON-lines file."""
    frame = spark.createDataFrame(rows, FEED_SCHEMA)
    stream_feed.write_landed_feed(frame.coalesce(1), folder)


def feed_row(i, text, lang="fr", minute=0):
    return (i, dt.datetime(2024, 3, 1, 9, minute, 7), lang, text, None if i % 2 else [])


def test_restart_reads_only_new_files(spark, workdir):
    land_feed(spark, f"{workdir}/landing/a", [feed_row(1, "x"), feed_row(2, "y")])
    stream = stream_feed.read_landed_feed(spark, f"{workdir}/landing/*")
    stream_feed.start_copy(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    land_feed(spark, f"{workdir}/landing/b", [feed_row(3, "z")])
    stream = stream_feed.read_landed_feed(spark, f"{workdir}/landing/*")
    stream_feed.start_copy(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    back = spark.read.schema(FEED_SCHEMA).parquet(f"{workdir}/out").orderBy("post_id").collect()
    assert [r.post_id for r in back] == [1, 2, 3]
    assert back[1].contributors == [] and back[0].contributors is None
    assert back[0].created_at == dt.datetime(2024, 3, 1, 9, 0, 7)


def test_relay_archives_and_publishes_the_same_texts(spark, workdir):
    land_feed(spark, f"{workdir}/landing/a", [feed_row(1, "#big_data now"), feed_row(2, "no tag"), feed_row(3, "#BIG_DATA\nx")])
    cluster = TopicCluster(f"{workdir}/cluster")
    stream_feed.start_feed_relay(
        spark, f"{workdir}/landing/*", cluster.brokers, f"{workdir}/archive/texts", f"{workdir}/ck",
        available_now=True,
    ).awaitTermination()
    published = sorted(r.value for r in read_topics(spark, cluster, ["feed-relay"]).collect())
    assert published == ["#BIG_DATA\nx", "#big_data now"]
    archived = sorted(r.value for r in spark.read.text(f"{workdir}/archive/*").collect())
    assert archived == sorted(["#big_data now", "#BIG_DATA", "x"])


def test_hashtag_windows_stream_equals_batch(spark, workdir):
    rows = [feed_row(i, f"#t{i % 3} #t0", minute=i) for i in range(6)]
    land_feed(spark, f"{workdir}/landing/a", rows)
    land_feed(spark, f"{workdir}/landing/b", [feed_row(90, None, lang="und", minute=59)])
    land_feed(spark, f"{workdir}/landing/c", [(91, dt.datetime(2024, 3, 1, 12), "und", None, None)])
    land_feed(spark, f"{workdir}/landing/d", [(92, dt.datetime(2024, 3, 1, 12, 1), "und", None, None)])
    counts = stream_feed.hashtag_window_stream(stream_feed.read_landed_feed(spark, f"{workdir}/landing/*", 1), watermark_delay="1 hour")
    stream_feed.start_copy(counts, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{workdir}/out").collect())
    batch = sorted(tuple(r) for r in hashtag_window_counts(spark.createDataFrame(rows, FEED_SCHEMA)).collect())
    assert streamed == batch and len(batch) > 0


def test_continuous_run_marks_idle_once(spark, workdir):
    """Spark reports idle triggers at most every 10 seconds, so the run lasts a little longer."""
    query = stream_eng.start_engagement_per_batch(
        spark, f"{workdir}/cluster", f"{workdir}/kpi", f"{workdir}/ck", f"{workdir}/status", trigger_seconds=1
    )
    try:
        deadline = time.time() + 60
        while not os.path.exists(f"{workdir}/status/_SUCCESS") and time.time() < deadline:
            time.sleep(1)
    finally:
        query.stop()
    assert [r.message for r in read_status(spark, f"{workdir}/status").collect()] == ["no event arrived"]


def test_relay_can_publish_whole_posts_as_json(spark, workdir):
    land_feed(spark, f"{workdir}/landing/a", [feed_row(7, "#big_data x", minute=3), feed_row(8, None)])
    cluster = TopicCluster(f"{workdir}/cluster")
    stream_feed.start_feed_relay(
        spark, f"{workdir}/landing/*", cluster.brokers, f"{workdir}/archive/texts", f"{workdir}/ck",
        payload="json", available_now=True,
    ).awaitTermination()
    values = [json.loads(r.value) for r in read_topics(spark, cluster, ["feed-relay"]).collect()]
    assert len(values) == 1
    post = values[0]
    assert (post["post_id"], post["lang"], post["text"]) == (7, "fr", "#big_data x")
    assert post["created_at"].startswith("2024-03-01T09:03:07.000000")


def test_idle_listener_marks_once_per_idle_spell(spark, workdir):
    status = f"{workdir}/status"
    listener = IdleMarkerListener(spark, status, "query-a")

    def marker_files():
        return sorted(f for f in os.listdir(status) if f.startswith("part-")) if os.path.exists(status) else []

    listener.onQueryIdle(SimpleNamespace(id="query-b"))
    assert marker_files() == []
    listener.onQueryIdle(SimpleNamespace(id="query-a"))
    first = marker_files()
    assert len(first) == 1
    listener.onQueryIdle(SimpleNamespace(id="query-a"))
    assert marker_files() == first
    listener.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="query-a", numInputRows=5)))
    listener.onQueryIdle(SimpleNamespace(id="query-a"))
    assert marker_files() != first
    listener.onQueryTerminated(SimpleNamespace(id="query-a"))
    listener.onQueryProgress(SimpleNamespace(progress=SimpleNamespace(id="query-a", numInputRows=5)))
    after_end = marker_files()
    listener.onQueryIdle(SimpleNamespace(id="query-a"))
    assert marker_files() == after_end


def test_state_has_as_many_parts_as_its_rows_call_for(spark, workdir):
    session, cores = int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism
    assert cores < session - 1
    assert [state_parts(spark, n) for n in (0, (cores + 1) * ROWS_PER_PART, 10**12)] == [cores, cores + 1, session]
    cluster = TopicCluster(f"{workdir}/cluster")
    run = dict(spark=spark, brokers=cluster.brokers, output_folder=f"{workdir}/posts", checkpoint=f"{workdir}/ck", available_now=True)

    def parts_after(chunk, offset):
        land_messages(spark, cluster, chunk, [("2024-03-01T09:01:00Z", "en", 1)], start_offset=offset)
        query = stream_eng.start_post_parsing(**run)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numShufflePartitions"]

    with state_sized_for(spark, rows=1):
        assert parts_after("c0", 0) == cores
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) == session
    assert parts_after("c1", 1) == cores
