"""Column functions against plain-Python statements of the same rules, on random inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmetrics.functions.columns import (
    lenient_int,
    parse_iso_utc,
    quarter_hour_label,
    space_tokens,
    trimmed_length,
    utc_day,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", "\r", "\n", "\x01", "​", "é", "😀", "#"]), max_size=12)


def expected_tokens(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_trimmed_length(s: str) -> int:
    edges = "".join(chr(c) for c in range(0x21))
    return len(s.strip(edges))


def expected_lenient_int(s: str):
    try:
        number = Decimal(s.strip(" "))
    except InvalidOperation:
        return None
    if not number.is_finite():
        return None
    whole = int(number)
    return whole if -(2**31) <= whole < 2**31 else None


def expected_labels(micros: int):
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    quarter = moment.minute // 15
    hour = f"{moment.hour:02d}"
    return moment.strftime("%Y-%m-%d"), f"{hour}:{quarter * 15:02d} - {hour}:{(quarter + 1) * 15}"


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_space_tokens_and_trimmed_length(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "s string")
    rows = frame.select(space_tokens("s").alias("t"), trimmed_length("s").alias("n")).collect()
    assert [r.t for r in rows] == [expected_tokens(v) for v in values]
    assert [r.n for r in rows] == [expected_trimmed_length(v) for v in values]


NUMBERISH = st.text(alphabet=st.sampled_from(list("0123456789") + ["-", ".", " ", "x"]), max_size=14).filter(
    lambda s: len(s.split(".")[-1]) <= 10
)


@SETTINGS
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_lenient_int(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in frame.select(lenient_int("s")).collect()]
    assert got == [expected_lenient_int(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000_000), min_size=1, max_size=40))
def test_day_and_quarter_hour_labels(spark, micros):
    frame = spark.createDataFrame([(m,) for m in micros], "m long").select(F.timestamp_micros("m").alias("t"))
    rows = frame.select(utc_day("t"), quarter_hour_label("t")).collect()
    assert [tuple(r) for r in rows] == [expected_labels(m) for m in micros]


def iso_text():
    date = st.tuples(st.integers(1990, 2030), st.integers(1, 13), st.integers(1, 31)).map(
        lambda d: f"{d[0]:04d}-{d[1]:02d}-{d[2]:02d}"
    )
    clock = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)).map(
        lambda t: f"T{t[0]:02d}:{t[1]:02d}:{t[2]:02d}"
    )
    fraction = st.integers(1, 6).flatmap(lambda n: st.integers(0, 10**n - 1).map(lambda v: f".{v:0{n}d}"))
    offset = st.sampled_from(["", "Z", "+01:00", "-05:30", "+14:00", "-00:00"])
    timed = st.tuples(date, clock, st.one_of(st.just(""), fraction), offset).map("".join)
    other = st.sampled_from(["01/03/2024 09:00", "2024", "2024-03", "2024-03-01 09:00:00", "", "2024-3-1"])
    return st.one_of(date, timed, other)


def expected_iso_time(s: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?", s):
        return None
    try:
        moment = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


@SETTINGS
@given(st.lists(iso_text(), min_size=1, max_size=40))
def test_iso_times_read_in_utc(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "s string")
    micros = [r[0] for r in frame.select(F.unix_micros(parse_iso_utc("s"))).collect()]
    epoch = dt.datetime(1970, 1, 1)
    expected = [None if (m := expected_iso_time(v)) is None else (m - epoch) // dt.timedelta(microseconds=1) for v in values]
    assert micros == expected
