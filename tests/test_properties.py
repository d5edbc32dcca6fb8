"""Laws the jobs must obey over the real test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedmetrics.operators import engagement as eng
from feedmetrics.operators import messages as msg
from feedmetrics.operators import posts, text
from feedmetrics.plans import catalog
from feedmetrics.plans import expected_sql as sql
from feedmetrics.sources.tables import read_table
from tests.conftest import as_bag, duck, tables_dir

NOW = "2024-03-15T00:00:00Z"
TABLES = tables_dir("sf0.01")


def test_figures_equal_distinct_per_post_rows(spark):
    figures = catalog.engagement_by_quarter_hour(spark, TABLES, NOW)
    per_post = catalog.engagement_per_post(spark, TABLES, NOW)
    assert as_bag(figures.collect()) == as_bag(per_post.distinct().collect())


def test_post_count_sums_to_kept_posts_with_id(spark):
    kept_with_id = catalog.parse_posts(spark, TABLES).where(F.col("id").isNotNull()).count()
    total = catalog.engagement_by_quarter_hour(spark, TABLES, NOW).agg(F.sum("post_count")).first()[0]
    assert total == kept_with_id


def test_figures_do_not_depend_on_arrival_order(spark):
    envelopes = read_table(spark, TABLES, "post_messages")
    shuffled = envelopes.orderBy(F.rand(seed=7)).repartition(5)
    a = eng.engagement_by_quarter_hour(eng.quarter_hour_buckets(eng.parse_posts(envelopes)), NOW)
    b = eng.engagement_by_quarter_hour(eng.quarter_hour_buckets(eng.parse_posts(shuffled)), NOW)
    assert as_bag(a.collect()) == as_bag(b.collect())


def test_merged_partials_equal_whole_figures(spark):
    envelopes = read_table(spark, TABLES, "post_messages")
    # Split by message identity: replayed copies of a message stay in one part.
    side = F.pmod(F.hash("topic", "partition", "offset"), F.lit(2))
    halves = [envelopes.where(side == 0), envelopes.where(side == 1)]
    partials = [eng.engagement_by_quarter_hour(eng.quarter_hour_buckets(eng.parse_posts(h)), NOW) for h in halves]
    merged = eng.merge_engagement(partials[0].unionByName(partials[1]))
    whole = catalog.engagement_by_quarter_hour(spark, TABLES, NOW)
    assert as_bag(merged.collect()) == as_bag(whole.collect())


def test_report_positions_follow_label_then_day(spark):
    rows = catalog.sort_rows(spark, TABLES, NOW).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [((r.quarter_hour is not None), r.quarter_hour or "", r.event_day) for r in rows]
    assert keys == sorted(keys)


def test_distinct_posters_within_tolerance(spark):
    estimates = {(r.event_day, r.quarter_hour): r.poster_estimate for r in catalog.distinct_posters_approx(spark, TABLES).collect()}
    exact = {(d, q): n for d, q, n in duck("sf0.01").sql(sql.DISTINCT_POSTERS_EXACT_SQL).fetchall()}
    assert estimates.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.2 * n


def test_word_counts_sum_to_token_count(spark):
    lines = read_table(spark, TABLES, "text_lines")
    tokens = text.words(lines).count()
    assert text.word_count(lines).agg(F.sum("occurrences")).first()[0] == tokens


def test_window_counts_are_twenty_per_occurrence(spark):
    occurrences = catalog.hashtags_by_language(spark, TABLES).count()
    total = catalog.hashtag_window_counts(spark, TABLES).agg(F.sum("tag_count")).first()[0]
    assert total == 20 * occurrences


@pytest.mark.parametrize("law", ["terms", "langs"])
def test_filters_distribute_over_union(spark, law):
    feed = read_table(spark, TABLES, "feed_posts")
    if law == "terms":
        both, one, two = (posts.track_terms(feed, t) for t in (["#big_data", "#spark"], ["#big_data"], ["#spark"]))
        assert set(as_bag(both.collect())) == set(as_bag(one.union(two).collect()))
        assert both.exceptAll(one.union(two)).count() == 0
    else:
        both = posts.filter_language(feed, ["en", "fr"])
        union = posts.filter_language(feed, ["en"]).union(posts.filter_language(feed, ["fr"]))
        assert as_bag(both.collect()) == as_bag(union.collect())


def test_message_merge_is_idempotent(spark):
    post_messages = read_table(spark, TABLES, "post_messages")
    postal_messages = read_table(spark, TABLES, "postal_messages")
    merged = msg.merge_message_tables(post_messages, postal_messages)
    again = msg.merge_message_tables(merged, post_messages, postal_messages)
    assert as_bag(merged.collect()) == as_bag(again.collect())
    assert merged.count() == merged.select("topic", "partition", "offset").distinct().count()


def test_preview_returns_rows_of_the_table(spark):
    feed = read_table(spark, TABLES, "feed_posts")
    preview = catalog.limit_rows(spark, TABLES, n=10)
    assert preview.count() == 10
    assert preview.exceptAll(feed).count() == 0


def test_session_view_is_private_and_global_view_is_shared(spark):
    catalog.temp_view_sql(spark, TABLES, view="posts_private", now=NOW).collect()
    other = spark.newSession()
    assert spark.catalog.tableExists("posts_private")
    assert not other.catalog.tableExists("posts_private")
    shared = catalog.global_view_sql(spark, TABLES, view="postal_shared")
    assert shared.sparkSession is not spark
    assert other.table("global_temp.postal_shared").count() == shared.count()
