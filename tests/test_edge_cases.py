"""Edge cases of the column functions and operators on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmetrics.functions.columns import (
    integer_divide,
    lenient_int,
    parse_iso_utc,
    quarter_hour_label,
    space_tokens,
    trimmed_length,
    utc_day,
)
from feedmetrics.functions.schemas import ENVELOPE_SCHEMA
from feedmetrics.operators import engagement as eng
from feedmetrics.operators import posts, retail, text
from feedmetrics.plans import jobs
from feedmetrics.sources.files import read_csv_inferred

NOW = "2024-03-20T10:00:00Z"


def envelopes(spark, payloads):
    """Post-topic envelopes, one per payload, with distinct offsets."""
    rows = [("feed-posts", 0, i, None, p, dt.datetime(2024, 3, 1, 12, 0)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def post(id_, time, lang, retweets):
    fields = {"id": id_, "lang": lang, "retweetCount": retweets, "text": "x"}
    if time is not None:
        fields["event_date"] = f"2024-03-01T{time}Z"
    return json.dumps(fields)


def test_engagement_edge_cases(spark):
    payloads = [
        post("a", "09:00:00", "en", 5),
        post("b", "09:07:00", "fr", 0),
        post("c", "09:14:59", "en", None),
        post("d", "09:15:00", "fr", 1),
        post(None, "09:29:59", "en", 2),
        post(None, "09:30:00", "en", 1),
        post("g", "23:59:59", "fr", 0),
        post("h", None, "en", 3),
        post("i", "09:01:00", "de", 9),
        post("j", "09:02:00", "EN", 9),
    ]
    buckets = eng.quarter_hour_buckets(eng.parse_posts(envelopes(spark, payloads)))
    figures = {tuple(r) for r in eng.engagement_by_quarter_hour(buckets, NOW).collect()}
    assert figures == {
        ("2024-03-20", None, 1, 1, 100.0),
        ("2024-03-01", "09:00 - 09:15", 3, 1, 33.33),
        ("2024-03-01", "09:15 - 09:30", 1, 2, 200.0),
        ("2024-03-01", "09:30 - 09:45", 0, 1, None),
        ("2024-03-01", "23:45 - 23:60", 1, 0, 0.0),
    }
    per_post = eng.engagement_per_post(buckets, NOW).collect()
    assert len(per_post) == 8
    assert {tuple(r) for r in per_post} == figures


def test_repost_rate_divides_before_multiplying(spark):
    frame = spark.createDataFrame([(23, 160)], "r long, n long")
    assert frame.select(eng.repost_pct(F.col("r"), F.col("n"))).first()[0] == 14.37


def test_malformed_payloads_yield_no_post_but_flatten_keeps_them(spark):
    payloads = [
        "oops",
        "",
        None,
        "[1,2,3]",
        '{"id": 5, "lang": "fr", "text": "cut',
        '{"Lang": "fr", "id": "1"}',
        '{"lang": "fr", "id": 7, "retweetCount": "3", "event_date": "01/03/2024 09:00"}',
        '{"lang": "fr", "id": "8", "event_date": "2024-03-02"}',
    ]
    frame = envelopes(spark, payloads)
    kept = eng.parse_posts(frame).select("id", "retweetCount", "event_date").collect()
    assert [tuple(r) for r in kept if r.id == "7"] == [("7", None, None)]
    assert [tuple(r) for r in kept if r.id == "8"] == [("8", None, dt.datetime(2024, 3, 2))]
    assert len(kept) == 2
    assert eng.flatten_posts(frame).count() == len(payloads)


def test_only_whole_json_objects_with_typed_fields_are_read(spark):
    payloads = {  # corrupted on purpose
        '{"id": true, "lang": "en", "text": {"a": 1}, "name": [1], "City": "true", "State": "{x"}': (None, "en", None, None, "true", "{x"),
        '{"id": 1.25, "lang": "fr", "text": "[a] b", "name": false}': ("1.25", "fr", "[a] b", None, None, None),
        "{'id': '1', 'lang': 'en'}": None,
        '{"id": "1", "lang": "en"} junk': None,
        '{"id": "1", "lang": "en"}{"id": "2", "lang": "en"}': None,
        '{"id": "1", "lang": "en"},{"id": "2", "lang": "en"}': None,
        '{"id": "1", "lang": "en", "retweetCount": NaN}': None,
        '[{"id": "1", "lang": "en"}]': None,
    }
    fields = ("id", "lang", "text", "name", "City", "State")
    frame = envelopes(spark, list(payloads))
    wanted = [found for found in payloads.values() if found]
    assert sorted(map(tuple, eng.parse_posts(frame, fields).collect()), key=lambda r: r[1]) == wanted
    assert eng.parse_posts(frame, fields, langs=None).where("lang IS NULL").count() == len(payloads) - len(wanted)


def test_replayed_messages_count_once_but_same_id_twice_counts_twice(spark):
    payload = post("a", "09:00:00", "en", 1)
    rows = [
        ("feed-posts", 0, 1, None, payload, dt.datetime(2024, 3, 1)),
        ("feed-posts", 0, 1, None, payload, dt.datetime(2024, 3, 1)),
        ("feed-posts", 0, 2, None, payload, dt.datetime(2024, 3, 1)),
    ]
    parsed = eng.parse_posts(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert parsed.count() == 2


def test_time_parsing_and_labels(spark):
    frame = spark.createDataFrame(
        [("2024-03-01T13:47:40.344Z",), ("2024-03-01T13:47:40",), ("2024-03-01",), ("01/03/2024 09:00",), (None,)],
        "s string",
    )
    got = frame.select(parse_iso_utc("s").alias("t")).select(
        "t", utc_day("t").alias("d"), quarter_hour_label("t").alias("q")
    ).collect()
    assert [(r.d, r.q) for r in got] == [
        ("2024-03-01", "13:45 - 13:60"),
        ("2024-03-01", "13:45 - 13:60"),
        ("2024-03-01", "00:00 - 00:15"),
        (None, None),
        (None, None),
    ]


def test_labels_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([("2024-03-01T23:59:59Z",)], "s string")
        row = frame.select(utc_day(parse_iso_utc("s")), quarter_hour_label(parse_iso_utc("s"))).first()
        assert tuple(row) == ("2024-03-01", "23:45 - 23:60")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "quantity,price,total,flat,net,tier",
    [
        ("1", "14.99", 14.99, 0, 14.99, 0),
        ("6", "2.50", 15.0, 0, 15.0, 3),
        ("6", "2.55", 15.3, 3, 12.3, 3),
        ("8", "2.50", 20.0, 3, 17.0, 3),
        ("1", "20.01", 20.01, 3, 17.01, 4),
        ("-2", "4.00", -8.0, 0, -8.0, 0),
        ("x", "1.00", None, 0, None, None),
        (" 6", "3,50", None, 0, None, None),
    ],
)
def test_discounts(spark, quantity, price, total, flat, net, tier):
    line = spark.createDataFrame(
        [("12345.0", "C500123", "10051A", "D", quantity, "01/02/2023 09:23", price, "France")],
        "_c0 string, InvoiceNo string, StockCode string, Description string, Quantity string, "
        "InvoiceDate string, UnitPrice string, Country string",
    )
    row = retail.retail_enrich(line, NOW).first()
    got_net = None if row.net_total is None else round(row.net_total, 6)
    assert (row.line_total, row.flat_discount, got_net, row.tier_discount) == (total, flat, net, tier)
    assert row.StockCode is None and row.order_key == "C500123|12345.0" and row.constant_value == 50


def test_stock_check_matches_codes_exactly(spark, tmp_path):
    columns = ["_c0", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Country"]
    codes = ["10051A", "10051a", "10051a", "POST", None]
    lines = spark.createDataFrame([("1", "2", c, "D", "1", "", "1", "France") for c in codes], ", ".join(f"{c} string" for c in columns))
    items = spark.createDataFrame([("10051A", "LAMP", None), ("POST", None, "service")], "stock_code string, item_name string, category string")
    jobs.run_stock_check_job(spark, lines, items, f"{tmp_path}/lines", f"{tmp_path}/unknown", NOW)
    checked = spark.read.parquet(f"{tmp_path}/lines")
    assert checked.columns[:-4] == retail.retail_enrich(lines, NOW).columns
    rows = [tuple(r) for r in checked.select("stock_text", "known_code", "item_name", "category").collect()]
    assert sorted(rows, key=str) == sorted(
        [("10051A", True, "LAMP", None), ("POST", True, None, "service"), (None, None, None, None)]
        + [("10051a", False, None, None)] * 2,
        key=str,
    )
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/unknown").collect()] == [("10051a", 2)]


def test_quoted_line_breaks_stay_within_a_retail_line(spark, tmp_path):
    (tmp_path / "2023-01-02.csv").write_text(
        ',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,Country\n1,2,3,"A\nB",1,x,2.50,France\n'
    )
    jobs.run_retail_batch_job(spark, str(tmp_path), f"{tmp_path}/out", NOW, multi_line=True)
    rows = jobs.read_retail_job_output(spark, f"{tmp_path}/out").select("Description", "line_total").collect()
    assert [tuple(r) for r in rows] == [("A\nB", 2.5)]


def test_lenient_int(spark):
    values = ["12345.0", " 6", "0100234", "C500123", "10051A", "", None, "99999999999", "-2.7", "POST"]
    frame = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in frame.select(lenient_int("v")).collect()] == [
        12345, 6, 100234, None, None, None, None, None, -2, None,
    ]


def test_integer_divide(spark):
    frame = spark.createDataFrame([(7,), (-7,), (None,)], "n int")
    assert [r[0] for r in frame.select(integer_divide("n", 2)).collect()] == [3.0, -3.0, None]
    with pytest.raises(Exception, match="division by zero"):
        frame.select(integer_divide("n", 0)).collect()
    assert frame.select(integer_divide("n", 0, on_zero=0.0)).first()[0] == 0.0


def test_space_tokens_and_trimmed_length(spark):
    frame = spark.createDataFrame([("a  b  ",), (" a",), ("",), ("  ",), (None,), ("\t ab \n",)], "s string")
    rows = frame.select(space_tokens("s").alias("t"), trimmed_length("s").alias("n")).collect()
    assert [r.t for r in rows] == [["a", "", "b"], ["", "a"], [""], [], None, ["\t", "ab", "\n"]]
    assert [r.n for r in rows] == [4, 1, 0, 0, None, 2]


def feed(spark, rows):
    schema = T.StructType(
        [
            T.StructField("post_id", T.LongType()),
            T.StructField("created_at", T.TimestampType()),
            T.StructField("lang", T.StringType()),
            T.StructField("text", T.StringType()),
            T.StructField("contributors", T.ArrayType(T.LongType())),
        ]
    )
    stamped = [(i, dt.datetime(2024, 3, 1, 9, 0, 7), lang, t, None) for i, (lang, t) in enumerate(rows)]
    return spark.createDataFrame(stamped, schema)


def test_hashtags_and_prefixes(spark):
    frame = feed(spark, [("fr", "#a x#b #A, # #a"), ("fr", "#big_data #big_data_fr #Big_Data"), ("FR", "#z")])
    tags = [r.hashtag for r in posts.hashtags(frame).collect()]
    assert tags == ["#a", "#A,", "#", "#a", "#big_data", "#big_data_fr", "#Big_Data", "#z"]
    prefixed = [r.hashtag for r in posts.hashtags_with_prefix(frame).collect()]
    assert prefixed == ["#big_data", "#big_data_fr"]
    assert posts.hashtags_by_language(frame).count() == 7


def test_track_terms(spark):
    frame = feed(spark, [("en", "go #Spark"), ("en", "#sparkle"), ("en", "x\t#SPARK\ny"), ("en", None), ("en", "#spark,")])
    kept = [r.text for r in posts.track_terms(frame, ["#spark"]).collect()]
    assert kept == ["go #Spark", "x\t#SPARK\ny"]
    assert posts.track_terms(frame, []).count() == 5


def test_one_hashtag_lies_in_twenty_windows(spark):
    frame = feed(spark, [("fr", "#solo")])
    counts = posts.hashtag_window_counts(frame).collect()
    assert len(counts) == 20 and all(r.tag_count == 1 for r in counts)
    assert all(r.window_start <= dt.datetime(2024, 3, 1, 9, 0, 7) < r.window_end for r in counts)


def test_line_profile(spark):
    frame = spark.createDataFrame([("straße data",), ("  ",), ("",), ("x 😀",)], "value string")
    rows = text.line_profile(frame).collect()
    assert rows[0].upper_text == "STRASSE DATA" and rows[0].has_keyword and rows[0].n_chars == 11
    assert rows[1].tokens == [] and rows[2].tokens == [""]
    assert rows[3].n_chars == 3


def test_text_with_letters_is_no_number(spark):
    texts = {"1E3": None, "85e2": None, "0x10": None, "6d": None, "1 2": None, "": None, " 12345.0 ": 12345, "-.9": 0, "+7.": 7, "3000000000": None}
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row.text: row.number for row in frame.select("text", lenient_int("text").alias("number")).collect()} == texts


def test_only_plain_numbers_make_a_numeric_column(spark, workdir):
    with open(f"{workdir}/odd.csv", "w") as file:
        file.write("a,b,c,d\n1.5,6d,1,0x1p3\n2e3,7f,2,1.0\n")
    found = read_csv_inferred(spark, f"{workdir}/odd.csv")
    assert [kind for _, kind in found.dtypes] == ["double", "string", "int", "string"]
    assert [tuple(row) for row in found.collect()] == [(1.5, "6d", 1, "0x1p3"), (2000.0, "7f", 2, "1.0")]
