"""Column expressions shared by the batch and streaming jobs.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and behaves the same whether the session runs in ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- lenient casts


_PLAIN_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def lenient_int(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer without ever raising.

    Surrounding whitespace is ignored and a decimal number is truncated toward
    zero ('12345.0' -> 12345). Text that is not a plain decimal number (``1E3`` is none), and
    numbers outside the 32-bit range, give NULL. Going through a wide decimal keeps the truncation
    exact, which a cast through double would not be for large values.
    """
    text = F.trim(as_column(c))
    return F.when(text.rlike(f"^{_PLAIN_DECIMAL}$"), text.try_cast("decimal(38,18)").try_cast("int"))


def is_plain_number(c: ColumnOrName) -> Column:
    """Whether a text is a decimal number, with an exponent or without, and nothing else."""
    return as_column(c).rlike(f"^{_PLAIN_DECIMAL}([eE][+-]?[0-9]+)?$")


def lenient_double(c: ColumnOrName) -> Column:
    """Text to a double without ever raising; text that is not a decimal number gives NULL.

    A cast alone would also read type suffixes (``6d``), hexadecimal numbers, NaN and Infinity.
    """
    text = F.trim(as_column(c))
    return F.when(is_plain_number(text), text.try_cast("double"))


def round_half_up(c: ColumnOrName, scale: int = 2) -> Column:
    """Round a double half up on its shortest decimal text (1.005 -> 1.01)."""
    return F.round(as_column(c), scale)


def integer_divide(num: ColumnOrName, deno: ColumnOrName | int, on_zero: float | None = None) -> Column:
    """Quotient truncated toward zero, returned as a double (7/2 -> 3.0, -7/2 -> -3.0).

    A zero divisor fails the query, unless ``on_zero`` names the value to return
    instead. NULL operands give NULL.
    """
    n = as_column(num).cast("long")
    d = (F.lit(deno) if isinstance(deno, int) else as_column(deno)).cast("long")
    # Remainder takes the sign of the dividend, so n - n % d is an exact multiple
    # of d and the division below is exact.
    safe_d = F.when(d == 0, F.lit(1).cast("long")).otherwise(d)
    quotient = ((n - n % safe_d) / safe_d).cast("double")
    if on_zero is None:
        zero_case = F.raise_error(F.lit("integer division by zero")).cast("double")
    else:
        zero_case = F.lit(float(on_zero))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, zero_case)
        .otherwise(quotient)
    )


# ------------------------------------------------------------------------ text

# Characters the JVM's String.trim strips: every code point up to U+0020.
_CONTROL_AND_SPACE_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trimmed_length(c: ColumnOrName) -> Column:
    """Code points left after stripping U+0000..U+0020 from both ends; NULL stays NULL."""
    return F.length(F.regexp_replace(as_column(c), _CONTROL_AND_SPACE_EDGES, ""))


def space_tokens(c: ColumnOrName) -> Column:
    """Split on the space character only, dropping trailing empty tokens.

    'a  b  ' -> ['a', '', 'b'], ' a' -> ['', 'a'], '' -> [''], '   ' -> [].
    Tabs, newlines and punctuation stay inside tokens. NULL gives NULL.
    """
    s = as_column(c)
    trimmed = F.rtrim(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def raw_space_split(c: ColumnOrName) -> Column:
    """Split on the space character only, keeping every token (for hashtag scans)."""
    return F.split(as_column(c), " ", -1)


def hashtag_tokens(c: ColumnOrName) -> Column:
    """Tokens of a space-split text that start with '#', in order, repeats kept."""
    return F.filter(raw_space_split(c), lambda t: t.startswith("#"))


def whitespace_tokens_lower(c: ColumnOrName) -> Column:
    """Lower-cased tokens split on runs of ASCII whitespace (space, \\t, \\n, \\r, \\f, \\v)."""
    return F.split(F.lower(as_column(c)), r"[ \t\n\r\f\x0B]+", -1)


# ------------------------------------------------------------------------ time

_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"


def parse_iso_utc(c: ColumnOrName) -> Column:
    """ISO-8601 text to a timestamp, reading text without an offset as UTC.

    Date-only text gives midnight UTC; any other format gives NULL. The explicit
    'Z' makes the result independent of the session time zone. One regular
    expression decides whether the text is ISO-8601 at all; the date-only and
    offset cases are then told apart by length and fixed positions, which costs
    far less per row than further expressions.
    """
    s = as_column(c)
    n = F.length(s)
    has_offset = s.endswith("Z") | (
        (n > 10) & F.substring(s, -6, 1).isin("+", "-") & (F.substring(s, -3, 1) == ":")
    )
    with_zone = (
        F.when(n == 10, F.concat(s, F.lit("T00:00:00Z")))
        .when(has_offset, s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.when(s.rlike(_ISO_TIMESTAMP), with_zone.try_cast("timestamp"))


def utc_epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 UTC (floor), as a long."""
    return F.floor(F.unix_micros(as_column(ts)) / 1_000_000).cast("long")


def utc_day(ts: ColumnOrName) -> Column:
    """'yyyy-MM-dd' of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_column(ts)) / (86_400 * 1_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def quarter_hour_label(ts: ColumnOrName) -> Column:
    """'HH:00 - HH:15' ... 'HH:45 - HH:60' of a timestamp in UTC; NULL for NULL.

    The last label of an hour ends at ':60' so labels sort in time order as text.
    """
    secs = utc_epoch_seconds(ts)
    hour = F.lpad(F.floor(F.pmod(secs, F.lit(86_400)) / 3600).cast("string"), 2, "0")
    quarter = F.floor(F.pmod(secs, F.lit(3600)) / 900).cast("int")
    start = F.lpad((quarter * 15).cast("string"), 2, "0")
    end = ((quarter + 1) * 15).cast("string")
    return F.concat(hour, F.lit(":"), start, F.lit(" - "), hour, F.lit(":"), end)


def timestamp_literal(now) -> Column:
    """A report time given as a datetime, ISO text or None (the query's start time)."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        return parse_iso_utc(F.lit(now))
    return F.lit(now).cast("timestamp")


def above_watermark(predicate: Column, event_time: ColumnOrName) -> Column:
    """A filter condition that stays above the stream's watermark node.

    The optimizer pushes a filter below ``withWatermark`` unless it refers to the
    event-time column; pushed below, it would stop filtered-out rows from moving
    event time forward. Guarding the predicate with the event time (which is
    never NULL past the watermark) keeps every timed row counting toward it.
    """
    return F.when(as_column(event_time).isNotNull(), predicate).otherwise(F.lit(False))
