"""Every batch job in the catalog against its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import inspect

import pytest

from feedmetrics.plans import catalog
from feedmetrics.plans import expected_sql as sql
from tests.conftest import assert_same_bag, duck, tables_dir

NOW = "2024-03-15T00:00:00Z"
NOW_DAY = "'2024-03-15'"
NOW_TS = "TIMESTAMP '2024-03-15 00:00:00'"

CASES = {
    "parse_posts": sql.PARSE_POSTS_SQL,
    "flatten_struct": sql.FLATTEN_STRUCT_SQL,
    "quarter_hour_buckets": sql.QUARTER_HOUR_BUCKETS_SQL,
    "engagement_by_quarter_hour": sql.ENGAGEMENT_BY_QUARTER_HOUR_SQL,
    "engagement_per_post": sql.ENGAGEMENT_PER_POST_SQL,
    "engagement_by_hour": sql.ENGAGEMENT_BY_HOUR_SQL,
    "engagement_lateness": sql.ENGAGEMENT_LATENESS_SQL,
    "window_count": sql.WINDOW_COUNT_SQL,
    "window_sum": sql.WINDOW_SUM_SQL,
    "sort_rows": sql.SORT_ROWS_SQL,
    "temp_view_sql": sql.TEMP_VIEW_SQL_SQL,
    "message_values": sql.MESSAGE_VALUES_SQL,
    "topic_inspect": sql.TOPIC_INSPECT_SQL,
    "message_dedup": sql.MESSAGE_DEDUP_SQL,
    "json_parse": sql.JSON_PARSE_SQL,
    "postal_events": sql.POSTAL_EVENTS_SQL,
    "global_view_sql": sql.GLOBAL_VIEW_SQL_SQL,
    "filter_language": sql.FILTER_LANGUAGE_SQL,
    "track_terms": sql.TRACK_TERMS_SQL,
    "post_texts": sql.POST_TEXTS_SQL,
    "post_details": sql.POST_DETAILS_SQL,
    "hashtags": sql.HASHTAGS_SQL,
    "hashtags_by_language": sql.HASHTAGS_BY_LANGUAGE_SQL,
    "hashtags_with_prefix": sql.HASHTAGS_WITH_PREFIX_SQL,
    "hashtag_window_counts": sql.HASHTAG_WINDOW_COUNTS_SQL,
    "hashtag_top_k": sql.HASHTAG_TOP_K_SQL,
    "hashtag_trends": sql.HASHTAG_TRENDS_SQL,
    "order_value_report": sql.ORDER_VALUE_REPORT_SQL,
    "retail_identifiers": sql.RETAIL_IDENTIFIERS_SQL,
    "retail_enrich": sql.RETAIL_ENRICH_SQL,
    "retail_undiscounted": sql.RETAIL_UNDISCOUNTED_SQL,
    "retail_country_totals": sql.RETAIL_COUNTRY_TOTALS_SQL,
    "retail_invoice_totals": sql.RETAIL_INVOICE_TOTALS_SQL,
    "integer_divide": sql.INTEGER_DIVIDE_SQL,
    "join_inner": sql.JOIN_INNER_SQL,
    "join_three_way": sql.JOIN_THREE_WAY_SQL,
    "join_full_outer": sql.JOIN_FULL_OUTER_SQL,
    "lenient_cast": sql.LENIENT_CAST_SQL,
    "row_count": sql.ROW_COUNT_SQL,
    "line_profile": sql.LINE_PROFILE_SQL,
    "word_count": sql.WORD_COUNT_SQL,
    "trimmed_length": sql.TRIMMED_LENGTH_SQL,
    "filter_contains": sql.FILTER_CONTAINS_SQL,
}


def run_job(spark, name: str, tables: str):
    job = getattr(catalog, name)
    kwargs = {"now": NOW} if "now" in inspect.signature(job).parameters else {}
    return job(spark, tables_dir(tables), **kwargs)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    expected = duck(tables).sql(CASES[name].replace("{now_day}", NOW_DAY).replace("{now_ts}", NOW_TS)).fetchall()
    actual = run_job(spark, name, tables).collect()
    assert_same_bag(actual, expected)
