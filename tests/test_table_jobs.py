"""Jobs that keep state or rank whole tables, against plain Python over the given tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedmetrics.functions.columns import lenient_int, utc_day
from feedmetrics.functions.schemas import ENVELOPE_SCHEMA
from feedmetrics.operators import engagement
from feedmetrics.operators.contributors import contributor_groups
from feedmetrics.operators.posters import poster_retention
from feedmetrics.operators.ranking import count_lower
from feedmetrics.operators.regions import regional_engagement
from feedmetrics.operators.retail import basket_rules, client_value, retail_enrich, suggestions
from feedmetrics.plans import language_guess
from feedmetrics.sources.tables import read_table
from feedmetrics.streaming.sessions import poster_sessions
from tests.conftest import as_bag, tables_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return tables_dir(request.param)


def message(offset, value, arrived, partition=0):
    return ("feed-posts", partition, offset, None, value, dt.datetime(2024, 3, 1) + dt.timedelta(seconds=arrived))


# ------------------------------------------------------------------ post table


# -------------------------------------------------------------------- sessions


def expected_sessions(posts, silence=30 * 60):
    by_poster = defaultdict(list)
    for row in posts:
        by_poster[row.userid].append((row.event_date, int((row.retweetCount or 0) > 0)))
    for poster, found in by_poster.items():
        found.sort()
        start = 0
        for at in range(1, len(found) + 1):
            if at == len(found) or (found[at][0] - found[at - 1][0]).total_seconds() > silence:
                run = found[start:at]
                yield poster, run[0][0], run[-1][0], len(run), sum(reposted for _, reposted in run)
                start = at


def test_sessions_end_after_a_silence(spark, tables):
    messages = read_table(spark, tables, "post_messages")
    posts = engagement.parse_posts(messages, ("event_date", "userid", "retweetCount")).where("event_date IS NOT NULL AND userid IS NOT NULL")
    assert as_bag(poster_sessions(messages).collect()) == as_bag(expected_sessions(posts.collect()))


def test_posts_just_half_an_hour_apart_belong_together(spark):
    def post(at, time):
        return message(at, json.dumps({"event_date": time, "userid": "made-up", "lang": "en", "id": str(at)}), at)

    times = ["2024-03-01T10:00:00Z", "2024-03-01T10:30:00Z", "2024-03-01T11:00:00.000001Z"]
    found = poster_sessions(spark.createDataFrame([post(*one) for one in enumerate(times)], ENVELOPE_SCHEMA))
    assert sorted(row.post_count for row in found.collect()) == [1, 2]


# --------------------------------------------------------------------- regions


# ---------------------------------------------------------------- contributors


def test_contributors_are_grouped_by_shared_posts(spark, tables):
    feed = read_table(spark, tables, "feed_posts")
    check_groups(feed, [row.contributors for row in feed.select("contributors").collect()])


def test_a_long_chain_is_one_group(spark):
    lists = [[at * 7 % 101, (at + 1) * 7 % 101] for at in range(60)] + [None, [], [None], [500, None, 500]]
    check_groups(spark.createDataFrame([(one,) for one in lists], "contributors array<long>"), lists)


def check_groups(feed, lists):
    group = {}
    for members in ([one for one in found or [] if one is not None] for found in lists):
        joined = set(members).union(*(group[one] for one in members if one in group))
        group |= dict.fromkeys(joined, joined)
    want = {(one, min(members), len(members)) for one, members in group.items()}
    found = [tuple(row) for row in contributor_groups(feed).collect()]
    assert len(found) == len(want) and set(found) == want


# ---------------------------------------------------------------------- retail


def test_basket_rules(spark, tables):
    lines = read_table(spark, tables, "retail_lines")
    baskets = defaultdict(set)
    for row in lines.select("InvoiceNo", "StockCode").collect():
        if row.InvoiceNo is not None and not row.InvoiceNo.startswith("C") and row.StockCode is not None:
            baskets[row.InvoiceNo].add(row.StockCode)
    codes = Counter(code for basket in baskets.values() for code in basket)
    pairs = Counter((one, other) for basket in baskets.values() for one in basket for other in basket if one != other)
    n, least = len(baskets), 0.003
    want = [(*pair, k, k / n, k / codes[pair[0]], k / codes[pair[0]] / (codes[pair[1]] / n)) for pair, k in pairs.items() if k / n >= least]
    assert want and as_bag(basket_rules(lines, least).collect()) == as_bag(want)


def test_suggestions(spark, tables):
    lines = read_table(spark, tables, "retail_lines")
    rules = basket_rules(lines, 0.003).checkpoint()
    goods = defaultdict(set)
    for row in lines.select(lenient_int("_c0").alias("client"), "InvoiceNo", "StockCode").dropna().collect():
        if not row.InvoiceNo.startswith("C"):
            goods[row.client].add(row.StockCode)
    leads = defaultdict(list)
    for row in rules.collect():
        leads[row.bought].append((row.also_bought, row.confidence))
    want = []
    for client, owned in goods.items():
        best = {}
        for code in sorted(owned):
            for suggested, confidence in leads[code]:
                if suggested not in owned and confidence > best.get(suggested, (0,))[0]:
                    best[suggested] = (confidence, code)
        ranked = sorted((-confidence, suggested, code) for suggested, (confidence, code) in best.items())[:3]
        want += [(client, rank, suggested, code, -less) for rank, (less, suggested, code) in enumerate(ranked, 1)]
    assert want and as_bag(suggestions(lines, rules, top=3).collect()) == as_bag(want)


def test_poster_retention(spark, tables):
    messages = read_table(spark, tables, "post_messages")
    posts = engagement.parse_posts(messages, fields=("event_date", "userid")).dropna()
    days = defaultdict(set)
    for row in posts.select("userid", F.unix_date(F.to_date(utc_day("event_date"))).alias("day")).collect():
        days[row.userid].add(row.day)
    posters = Counter(min(found) for found in days.values())
    returned = Counter((min(found), day - min(found)) for found in days.values() for day in found)
    result = poster_retention(messages).withColumn("first_day", F.unix_date("first_day")).collect()
    assert {tuple(row[:4]) for row in result} == {(first, after, posters[first], n) for (first, after), n in returned.items()}
    assert len(result) == len(returned) and sum(row.posters for row in result if row.days_after == 0) == len(days)
    assert all(abs(row.returned_pct - 100 * row.returned / row.posters) <= 0.005000001 for row in result)


def test_client_value(spark, tables):
    lines = read_table(spark, tables, "retail_lines")
    totals = retail_enrich(lines, keep=["file_name"]).select(lenient_int("client_id").alias("client_id"), "InvoiceNo", "line_total", "file_name")
    clients = defaultdict(lambda: [None, set(), 0.0])
    for row in totals.collect():
        if row.client_id is not None:
            client = clients[row.client_id]
            client[2] += row.line_total or 0
            if row.InvoiceNo is not None and not row.InvoiceNo.startswith("C"):
                client[0] = max(client[0] or "", row.file_name[:10])
                client[1].add(row.InvoiceNo)
    rows = [(one, day, len(invoices), round(spend, 2)) for one, (day, invoices, spend) in clients.items() if invoices]

    def score(at, value):
        return math.floor(5 * sum(row[at] < value for row in rows) / len(rows)) + 1

    want = [(one, dt.date.fromisoformat(day), n, spend, score(1, day), score(2, n), score(3, spend)) for one, day, n, spend in rows]
    assert as_bag(client_value(lines).collect()) == as_bag(want)


def test_lower_values_are_counted_across_ranges(spark):
    values = [value * value % 97 for value in range(500)]
    found = dict(count_lower(spark.createDataFrame([(value,) for value in values], "v int"), "v").collect())
    assert found == {value: sum(other < value for other in values) for value in values}


# ----------------------------------------------------------------------- relay


# ------------------------------------------------------------------- languages


def test_saved_model_guesses_held_out_posts(spark, tables, workdir):
    posts = language_guess.distinct_posts(read_table(spark, tables, "feed_posts"))
    language_guess.save_model(language_guess.learn_languages(posts), f"{workdir}/model")
    guesses = language_guess.guess_languages(posts, f"{workdir}/model")
    assert guesses.count() == posts.count() and guesses.where("guessed_lang IS NULL").isEmpty()
    report = language_guess.report_right_guesses(guesses).collect()
    assert sum(row.posts * row.right_share for row in report) / sum(row.posts for row in report) >= 0.9
