"""Physical plans: no Python evaluation, pruned scans, pushed filters, bounded ranking."""

from __future__ import annotations

import inspect
import uuid

import pytest

from feedmetrics.operators import engagement as eng
from feedmetrics.plans import catalog, jobs
from feedmetrics.streaming.engagement import closed_bucket_figures
from feedmetrics.streaming.sessions import poster_sessions
from tests.conftest import as_bag, tables_dir

TABLES = tables_dir("sf0.01")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
JOBS = [
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__
]


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, TABLES))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_figures_aggregate_without_window_and_prune_the_scan(spark):
    frame = catalog.engagement_by_quarter_hour(spark, TABLES, "2024-03-15T00:00:00Z")
    plan = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    physical = plan_text(frame)
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in physical
    assert "HashAggregate" in physical and "SortAggregate" not in physical


def test_topic_filter_reaches_the_scan(spark):
    physical = plan_text(catalog.topic_inspect(spark, TABLES))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,feed-posts)]" in physical


def test_top_k_ranks_with_a_group_limit(spark):
    physical = plan_text(catalog.hashtag_top_k(spark, TABLES))
    assert "WindowGroupLimit" in physical


def test_payloads_are_parsed_once(spark):
    physical = plan_text(catalog.engagement_by_quarter_hour(spark, TABLES, "2024-03-15T00:00:00Z"))
    # Besides the payload's parse, only type checks of text that looks like another JSON type.
    type_checks = physical.count("VariantType,true), (allow")
    assert physical.count("from_json(ArrayType(") == 1, physical
    assert physical.count("from_json(") == 1 + type_checks, physical


# Jobs whose single-partition step handles a bounded row count: the global count
# combines one partial count per task, the report order ranks at most 97 labels, and
# client scores add up one total per range of values.
BOUNDED_SINGLE_PARTITION = {"row_count", "sort_rows", "retail_client_value"}


@pytest.mark.parametrize("name", JOBS)
def test_no_pairwise_joins_sort_aggregates_or_unbounded_single_tasks(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, TABLES))
    assert not any(node in plan for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "SortAggregate")), plan
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, plan


@pytest.mark.parametrize(
    "name,read_schema",
    [
        ("hashtags", "struct<text:string>"),
        ("hashtags_by_language", "struct<lang:string,text:string>"),
        ("word_count", "struct<value:string>"),
        ("retail_identifiers", "struct<_c0:string,InvoiceNo:string,StockCode:string>"),
        ("postal_events", "struct<topic:string,partition:int,offset:bigint,value:string>"),
        ("lenient_cast", "struct<orderid:string,productid:string,quantity:string>"),
    ],
)
def test_scans_read_only_needed_columns(spark, name, read_schema):
    assert f"ReadSchema: {read_schema}" in plan_text(getattr(catalog, name)(spark, TABLES))


def test_language_filter_reaches_the_feed_scan(spark):
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,fr)]" in plan_text(catalog.hashtags_by_language(spark, TABLES))


def test_bucketed_message_table_deduplicates_without_a_shuffle(spark, workdir):
    table = f"messages_{uuid.uuid4().hex[:8]}"
    messages = spark.read.parquet(f"{TABLES}/post_messages.parquet")
    jobs.save_message_table(spark, messages, table, f"{workdir}/store", buckets=8)

    def figures(envelopes):
        posts = eng.parse_posts(envelopes, fields=eng.FIGURE_FIELDS)
        return eng.engagement_by_quarter_hour(eng.quarter_hour_buckets(posts), "2024-03-15T00:00:00Z")

    stored = figures(spark.table(table))
    assert plan_text(stored).count("Exchange hashpartitioning") == 1
    assert as_bag(stored.collect()) == as_bag(figures(messages).collect())


def test_messages_that_come_once_are_parsed_without_a_shuffle(spark):
    messages = spark.read.parquet(f"{TABLES}/post_messages.parquet").dropDuplicates(["topic", "partition", "offset"]).localCheckpoint()
    once = eng.parse_posts(messages, come_once=True)
    assert "Exchange" not in plan_text(once)
    assert as_bag(once.collect()) == as_bag(eng.parse_posts(messages).collect())


@pytest.mark.parametrize("job", [lambda messages: closed_bucket_figures(messages, deduplicate=False), poster_sessions])
def test_event_time_jobs_work_out_the_time_of_a_message_once(spark, job):
    physical = plan_text(job(spark.read.parquet(f"{TABLES}/post_messages.parquet")))
    assert physical.count("RLIKE(") == 1, physical
