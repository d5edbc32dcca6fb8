"""Command-line entry points for the jobs, for ``spark-submit`` or ``python -m feedmetrics``.

Each sub-command takes its inputs, outputs and checkpoints as arguments and uses
the session that ``spark-submit`` configures (master, memory, checkpoint folder,
state store); nothing here sets cluster-wide options.

Examples::

    python -m feedmetrics report engagement_by_quarter_hour --tables /data/tables --output /reports/kpi
    python -m feedmetrics engagement-stream --brokers k1:9092 --output /kpi --checkpoint /ck/kpi --status /kpi/status
    python -m feedmetrics retail-job --input /landing/retail --output /tables/retail_lines_enriched
    python -m feedmetrics word-count --input '/landing/text/*' --output /reports/words
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedmetrics.operators.messages import topic_listing
from feedmetrics.plans import catalog, jobs, post_table, publishing
from feedmetrics.sinks.files import overwrite_csv, write_table
from feedmetrics.sources.topics import TopicCluster, read_topics
from feedmetrics.streaming import engagement as stream_eng
from feedmetrics.streaming import feed as stream_feed
from feedmetrics.streaming import postal as stream_postal
from feedmetrics.streaming.sessions import start_poster_sessions

REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == catalog.__name__
)


def _add_connection(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--brokers", required=True)
    parser.add_argument("--security-protocol")
    parser.add_argument("--kerberos-service-name")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmetrics", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="run a batch job over a folder of Parquet tables and write it as Parquet")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--tables", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--now", help="report time (ISO-8601) standing in for posts without a time")
    report.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                        help="csv writes one headerless part, as the KPI feed expects")

    for name, help_text in (
        ("engagement-stream", "closed quarter-hour figures by event time"),
        ("engagement-per-batch", "each micro-batch's partial figures"),
    ):
        stream = sub.add_parser(name, help=help_text)
        _add_connection(stream)
        stream.add_argument("--starting", choices=["earliest", "latest"], default="earliest")
        stream.add_argument("--topics", nargs="+", default=list(stream_eng.POST_TOPICS))
        stream.add_argument("--output", required=True)
        stream.add_argument("--checkpoint", required=True)
        stream.add_argument("--status")
        stream.add_argument("--trigger-seconds", type=int, default=600)
        if name == "engagement-per-batch":
            stream.add_argument("--kpi-table", help="also merge each batch's partials into this KPI table")

    postal = sub.add_parser("postal-consumer", help="parse and show the postal topic every 15 seconds")
    _add_connection(postal)
    postal.add_argument("--starting", choices=["earliest", "latest"], default="earliest")
    postal.add_argument("--topic", default=stream_postal.POSTAL_TOPIC)
    postal.add_argument("--output", required=True)
    postal.add_argument("--checkpoint", required=True)
    postal.add_argument("--trigger-seconds", type=int, default=15)

    relay = sub.add_parser("feed-relay", help="archive and publish landed feed posts that mention tracked terms")
    relay.add_argument("--landing", required=True)
    _add_connection(relay)
    relay.add_argument("--topic", default="feed-relay")
    relay.add_argument("--archive-prefix", required=True)
    relay.add_argument("--checkpoint", required=True)
    relay.add_argument("--terms", nargs="*", default=list(stream_feed.RELAY_TERMS))
    relay.add_argument("--payload", choices=["text", "json"], default="text")

    accounts = sub.add_parser("table-to-topic", help="publish rows of a database table as JSON messages")
    accounts.add_argument("--url", required=True)
    accounts.add_argument("--table", required=True)
    accounts.add_argument("--user")
    accounts.add_argument("--password")
    accounts.add_argument("--driver")
    accounts.add_argument("--partition-column", help="numeric column to read the table by, in parallel slices")
    accounts.add_argument("--lower-bound", type=int)
    accounts.add_argument("--upper-bound", type=int)
    accounts.add_argument("--slices", type=int)
    _add_connection(accounts)
    accounts.add_argument("--topic", default="db-accounts")

    relay_rows = sub.add_parser("relay-new-rows", help="publish the rows a database table gained since the last run")
    relay_rows.add_argument("--url", required=True)
    relay_rows.add_argument("--table", required=True)
    relay_rows.add_argument("--user")
    relay_rows.add_argument("--password")
    relay_rows.add_argument("--driver")
    relay_rows.add_argument("--key-column", required=True, help="numeric column that rises with every new row")
    relay_rows.add_argument("--columns", nargs="+", required=True)
    relay_rows.add_argument("--connections", type=int, default=8)
    relay_rows.add_argument("--state", required=True, help="folder that keeps what has been published")
    _add_connection(relay_rows)
    relay_rows.add_argument("--topic", default="customers")

    posts = sub.add_parser("post-table", help="bring the table of current posts up to date from the post topics")
    _add_connection(posts)
    posts.add_argument("--starting", default="earliest")
    posts.add_argument("--topics", nargs="+", default=list(stream_eng.POST_TOPICS))
    posts.add_argument("--posts", required=True, help="folder of the post table")
    posts.add_argument("--rejects", required=True, help="folder of unusable messages and their reasons")

    sessions = sub.add_parser("poster-sessions", help="follow posters' sessions of activity and write those that ended")
    _add_connection(sessions)
    sessions.add_argument("--starting", choices=["earliest", "latest"], default="earliest")
    sessions.add_argument("--topics", nargs="+", default=list(stream_eng.POST_TOPICS))
    sessions.add_argument("--output", required=True)
    sessions.add_argument("--checkpoint", required=True)
    sessions.add_argument("--silence", default="30 minutes")
    sessions.add_argument("--lateness", default="3 days")

    retail = sub.add_parser("retail-job", help="enrich daily retail CSV files into a table partitioned by day")
    retail.add_argument("--input", required=True)
    retail.add_argument("--output", required=True)
    retail.add_argument("--now")
    retail.add_argument("--multi-line", action="store_true", help="fields may hold quoted line breaks")

    orders = sub.add_parser("orders-job", help="join tab-separated order exports into one table")
    orders.add_argument("--order-lines", required=True)
    orders.add_argument("--orders", required=True)
    orders.add_argument("--products", required=True)
    orders.add_argument("--output", required=True)

    inspect_topic = sub.add_parser("topic-inspect", help="list the messages of a topic and report how many there are")
    _add_connection(inspect_topic)
    inspect_topic.add_argument("--topic", default="feed-posts")
    inspect_topic.add_argument("--rows", type=int, default=20)

    words = sub.add_parser("word-count", help="count the words of text files and save them as text")
    words.add_argument("--input", required=True)
    words.add_argument("--output", required=True)
    return parser


def _cluster(args) -> TopicCluster:
    return TopicCluster(
        args.brokers,
        security_protocol=args.security_protocol,
        kerberos_service_name=args.kerberos_service_name,
    )


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"feedmetrics-{args.command}").getOrCreate()
    if args.command == "report":
        job = getattr(catalog, args.name)
        kwargs = {"now": args.now} if "now" in inspect.signature(job).parameters else {}
        result = job(spark, args.tables, **kwargs)
        if args.format == "csv":
            overwrite_csv(result, args.output)
        else:
            write_table(result, args.output)
    elif args.command == "engagement-stream":
        stream_eng.start_engagement_stream(
            spark, args.brokers, args.output, args.checkpoint, args.status, args.topics,
            trigger_seconds=args.trigger_seconds, cluster=_cluster(args), starting=args.starting,
        ).awaitTermination()
    elif args.command == "engagement-per-batch":
        stream_eng.start_engagement_per_batch(
            spark, args.brokers, args.output, args.checkpoint, args.status, args.topics,
            trigger_seconds=args.trigger_seconds, cluster=_cluster(args), kpi_folder=args.kpi_table,
            starting=args.starting,
        ).awaitTermination()
    elif args.command == "postal-consumer":
        stream_postal.start_postal_consumer(
            spark, args.brokers, args.output, args.checkpoint, args.topic, trigger_seconds=args.trigger_seconds,
            cluster=_cluster(args), starting=args.starting,
        ).awaitTermination()
    elif args.command == "feed-relay":
        stream_feed.start_feed_relay(
            spark, args.landing, args.brokers, args.archive_prefix, args.checkpoint, args.terms, args.topic,
            args.payload, cluster=_cluster(args),
        ).awaitTermination()
    elif args.command == "table-to-topic":
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        publishing.publish_table_rows(
            spark, args.url, args.table, _cluster(args), args.topic, properties=props,
            partition_column=args.partition_column, lower_bound=args.lower_bound, upper_bound=args.upper_bound,
            num_partitions=args.slices,
        )
    elif args.command == "relay-new-rows":
        props = {k: v for k, v in (("user", args.user), ("password", args.password), ("driver", args.driver)) if v}
        publishing.relay_new_rows(
            spark, args.url, args.table, args.key_column, args.columns, _cluster(args), args.topic, args.state, props, args.connections
        )
    elif args.command == "post-table":
        post_table.run_post_table_job(spark, _cluster(args), args.topics, args.posts, args.rejects, args.starting)
    elif args.command == "poster-sessions":
        start_poster_sessions(
            spark, _cluster(args), args.output, args.checkpoint, args.topics, args.silence, args.lateness, starting=args.starting
        ).awaitTermination()
    elif args.command == "retail-job":
        jobs.run_retail_batch_job(spark, args.input, args.output, args.now, args.multi_line)
    elif args.command == "orders-job":
        jobs.run_order_lines_job(spark, args.order_lines, args.orders, args.products, args.output)
    elif args.command == "topic-inspect":
        listing = topic_listing(read_topics(spark, _cluster(args), [args.topic]), args.topic)
        listing.show(args.rows, truncate=False)
        print(f"{args.topic}: {listing.count()} messages")
    elif args.command == "word-count":
        jobs.run_word_count_job(spark, args.input, args.output)
