"""Fixed schemas of the feeds, topics and exports the jobs read.

Every field is nullable: JSON parsing never enforces NOT NULL, and the inputs are
raw, uncleaned data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Post payload carried in the value of the post topics. ``event_date`` is kept as
# text here and turned into a UTC timestamp by ``parse_event_time`` so that the
# accepted formats do not depend on the session's time zone or parser policy.
POST_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("event_date", T.StringType()),
    ("id", T.StringType()),
    ("text", T.StringType()),
    ("lang", T.StringType()),
    ("userid", T.StringType()),
    ("name", T.StringType()),
    ("screenName", T.StringType()),
    ("location", T.StringType()),
    ("followersCount", T.IntegerType()),
    ("retweetCount", T.IntegerType()),
    ("favoriteCount", T.IntegerType()),
    ("Zipcode", T.StringType()),
    ("ZipCodeType", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
)
POST_COLUMNS: tuple[str, ...] = tuple(name for name, _ in POST_FIELDS)


def post_payload_schema(fields: tuple[str, ...] | list[str] | None = None) -> T.StructType:
    """JSON schema of a post payload, optionally narrowed to ``fields``.

    Narrowing lets Jackson skip converting fields a job never reads, which matters
    when the payload is the widest column of the largest table.
    """
    wanted = set(POST_COLUMNS if fields is None else fields)
    unknown = wanted - set(POST_COLUMNS)
    if unknown:
        raise ValueError(f"unknown post fields: {sorted(unknown)}")
    return T.StructType(
        [T.StructField(name, dtype, True) for name, dtype in POST_FIELDS if name in wanted]
    )


# Postal payload of the postal topic; the zip code is a JSON integer here.
POSTAL_SCHEMA = T.StructType(
    [
        T.StructField("Zipcode", T.IntegerType(), True),
        T.StructField("ZipCodeType", T.StringType(), True),
        T.StructField("City", T.StringType(), True),
        T.StructField("State", T.StringType(), True),
    ]
)

# Envelope of one topic message, as delivered by a Kafka source once key and
# value are cast to text.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(ENVELOPE_SCHEMA.fieldNames())
MESSAGE_ID: tuple[str, ...] = ("topic", "partition", "offset")

# Feed post as landed by the feed collector.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("lang", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("contributors", T.ArrayType(T.LongType(), True), True),
    ]
)

# Header of the daily retail CSV files; the first header cell is blank.
RETAIL_CSV_COLUMNS: tuple[str, ...] = (
    "_c0",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "Country",
)
RETAIL_CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RETAIL_CSV_COLUMNS])

# Engagement figures as written to and read back from the KPI CSV folder.
ENGAGEMENT_SCHEMA = T.StructType(
    [
        T.StructField("event_day", T.StringType(), True),
        T.StructField("quarter_hour", T.StringType(), True),
        T.StructField("post_count", T.LongType(), True),
        T.StructField("reposted_count", T.LongType(), True),
        T.StructField("repost_pct", T.DoubleType(), True),
    ]
)
ENGAGEMENT_COLUMNS: tuple[str, ...] = tuple(ENGAGEMENT_SCHEMA.fieldNames())
