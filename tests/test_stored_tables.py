"""Postal history, search index, erasure and order shipping, against plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmetrics.functions.schemas import ENVELOPE_SCHEMA
from feedmetrics.operators.engagement import parse_post_payloads
from feedmetrics.plans import erasure, jobs, post_search
from feedmetrics.sources.tables import read_table
from feedmetrics.streaming.shipping import LINES, ORDERS, order_shipping, start_order_shipping
from tests.conftest import as_bag, assert_same_bag, duck, tables_dir

START = dt.datetime(2024, 3, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return tables_dir(request.param)


# -------------------------------------------------------------- postal history


def expected_periods(records):
    """Periods of (code, time, message identity, type, city, state) rows."""
    in_force = {}
    for row in sorted(records, key=lambda r: r[:5]):
        in_force[row[0], row[1]] = tuple(row[5:])
    for code, found in itertools.groupby(sorted(in_force, key=lambda one: one), key=lambda one: one[0]):
        runs = [(place, next(run)[1]) for place, run in itertools.groupby(found, key=lambda one: in_force[one])]
        for (place, since), after in itertools.zip_longest(runs, runs[1:]):
            yield code, *place, since, after[1] if after else None


# ---------------------------------------------------------------------- search


def expected_matches(posts, queries, k):
    def words(text):
        return [word for word in re.split(r"[ \t\n\r\f\x0b]+", text.lower()) if word]

    found = {post: Counter(words(text)) for post, text in posts.items() if text and words(text)}
    mean = sum(sum(counts.values()) for counts in found.values()) / len(found)
    holders = Counter(word for counts in found.values() for word in counts)
    for query in queries:
        scores = {}
        for post, counts in found.items():
            parts = [
                math.log(1 + (len(found) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * counts[w]
                / (counts[w] + 0.3 + 0.9 * sum(counts.values()) / mean)
                for w in sorted(set(words(query))) if w in counts
            ]
            if parts:
                scores[post] = round(sum(parts), 6)
        for rank, post in enumerate(sorted(scores, key=lambda one: (-scores[one], one))[:k], 1):
            yield query, rank, post, scores[post], posts[post]


def test_search_answers_from_an_index_that_grows(spark, tables, workdir):
    feed = read_table(spark, tables, "feed_posts")
    queries = ["spark kafka", "Fenêtre données", "#big_data cloud", "SPARK spark", "no-such-word", " "]
    for part in (feed.where("post_id % 3 = 0"), feed, feed.limit(50)):
        post_search.index_posts(spark, part, workdir + "/index")
    posts = {row.post_id: row.text for row in feed.select("post_id", "text").collect()}
    expected = list(expected_matches(posts, queries, 10))
    assert len(expected) > 20
    assert_same_bag(post_search.search_posts(spark, workdir + "/index", queries).collect(), expected)


# --------------------------------------------------------------------- erasure


def test_erased_posters_stay_out(spark, tables, workdir):
    messages = read_table(spark, tables, "post_messages")
    table, requests = workdir + "/messages", workdir + "/requests"
    posts = parse_post_payloads(messages, fields=("userid",), langs=None, keep=ENVELOPE_SCHEMA.names)
    rows = {row[:3]: row for row in posts.collect()}
    asked = sorted({row.userid for row in rows.values() if row.userid and row.userid.endswith("1")})
    assert asked
    erasure.deliver_messages(spark, messages, table, requests)
    assert jobs.read_message_table(spark, table).count() == len(rows)
    for part in (asked[::2], asked[1::2], asked[::2]):
        erasure.erase_posters(spark, spark.createDataFrame([(one,) for one in [*part, None]], "userid string"), table, requests)
    kept = [row[:6] for row in rows.values() if row.key not in asked and row.userid not in asked]
    stored = spark.read.parquet(table).where("offset IS NOT NULL").select(*ENVELOPE_SCHEMA.names)
    assert_same_bag(stored.collect(), kept)
    erasure.deliver_messages(spark, messages, table, requests)
    assert_same_bag(jobs.read_message_table(spark, table).collect(), kept)


def test_days_that_lose_all_messages(spark, workdir):
    # Made-up posters and messages; the second day has only one poster's.
    rows = [("posts", 0, n, key, value, START + dt.timedelta(days=day)) for n, (key, value, day) in enumerate([
        ("u1", None, 0), ("u2", "", 0), (None, '{"userid":"u1"}', 1), ("U1", '{"userid":"u11"}', 0), ("u1", '{"userid":"u2"}', 1),
    ])]
    messages, table = spark.createDataFrame(rows, ENVELOPE_SCHEMA), workdir + "/messages"
    for _ in range(2):
        erasure.deliver_messages(spark, messages, table, workdir + "/requests")
        erasure.erase_posters(spark, spark.createDataFrame([("u1",)], "userid string"), table, workdir + "/requests")
        assert sorted(row.offset for row in jobs.read_message_table(spark, table).collect()) == [1, 3]


# -------------------------------------------------------------------- shipping

SHIPPING_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, count(l_shipdate), min(l_shipdate)
FROM orders LEFT JOIN lineitem
  ON l_orderkey = o_orderkey AND l_shipdate BETWEEN o_orderdate AND o_orderdate + INTERVAL 90 DAY
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
"""


def test_shipping_of_whole_tables(spark, tables):
    con = duck(tables)
    for table in ("orders", "lineitem"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    found = order_shipping(read_table(spark, tables, "orders"), read_table(spark, tables, "lineitem"))
    assert_same_bag(found.collect(), con.sql(SHIPPING_SQL).fetchall())


@pytest.mark.parametrize("ahead", ["orders", "lines"])
def test_each_order_is_reported_once_after_its_wait(spark, workdir, ahead):
    def day(number):
        return None if number is None else START + dt.timedelta(days=number)

    # One file for each list. The last two of each stand for later traffic, which ends the wait of all others.
    orders = [[(1, 10, 0), (2, 10, 5), (3, None, 5), (4, 11, None)], [(5, 12, 200)], [(7, 1, 600)], [(8, 1, 601)]]
    lines = [[(5, None), (1, 0), (2, 4), (9, 10)], [(1, 90), (1, 90), (1, 91), (2, 96), (5, 250)], [(9, 600)], [(9, 601)]]
    files = {
        "orders": [([(key, customer, day(date)) for key, customer, date in rows], ORDERS) for rows in orders],
        "lines": [([(key, day(date)) for key, date in rows], LINES) for rows in lines],
    }

    def land(name, part):
        for rows, schema in part:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")

    def reported():
        start_order_shipping(
            spark, f"{workdir}/orders", f"{workdir}/lines", f"{workdir}/out", f"{workdir}/checkpoint", available_now=True, max_per_trigger=1
        ).awaitTermination()
        return as_bag(spark.read.parquet(f"{workdir}/out").collect())

    behind = "lines" if ahead == "orders" else "orders"
    land(ahead, files[ahead][:2])
    land(behind, files[behind][:1])
    assert not reported()
    land(behind, files[behind][1:2])
    for name in files:
        land(name, files[name][2:])
    expected = [(1, 10, day(0), 3, day(0)), (2, 10, day(5), 0, None), (3, None, day(5), 0, None), (5, 12, day(200), 1, day(250))]
    assert reported() == as_bag(expected)
