"""Engagement by state: posts meet the postal record that was in force when they were written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmetrics.functions.columns import utc_day
from feedmetrics.functions.payloads import parse_payloads
from feedmetrics.functions.schemas import MESSAGE_ID, POSTAL_SCHEMA
from feedmetrics.operators.engagement import parse_posts, repost_flag, repost_pct
from feedmetrics.operators.messages import distinct_messages

SLOT_SECONDS = 3600


def _slot(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (SLOT_SECONDS * 1_000_000)).cast("long")


def state_in_force(posts: DataFrame, records: DataFrame) -> DataFrame:
    """``posts`` (code, event_date, ...) with ``state``: that of the latest record of their code up to their time.

    ``records`` holds code, since, state, partition and offset; of records at one time, that of the highest
    partition, then offset counts. Posts without a code or an earlier record get NULL.

    A frequent code would put all its posts into one task if they were ordered by code. So time is cut into slots: each
    slot of a code is ordered by itself, and starts with the last record from before it. That one is found among the
    last records of all slots, which are few however many posts and records there are.
    """
    placed = records.where(F.col("code").isNotNull()).select(
        "code", _slot(F.col("since")).alias("slot"), F.struct("since", "partition", "offset", "state").alias("record")
    )
    coded = posts.where(F.col("code").isNotNull()).withColumn("slot", _slot(F.col("event_date")))
    newest = F.row_number().over(Window.partitionBy("code", "slot").orderBy(F.desc("record")))
    slots = placed.withColumn("turn", newest).where("turn = 1").drop("turn")
    slots = slots.unionByName(coded.select("code", "slot").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("code").orderBy("slot").rangeBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.last("record", ignorenulls=True).over(earlier))
    # Only slots with posts need the record from before them.
    opening = slots.where("record IS NULL AND before IS NOT NULL").select("code", "slot", F.col("before").alias("record"))

    post = F.struct(*posts.columns).alias("post")
    events = placed.unionByName(opening).withColumn("at", F.col("record.since"))
    events = events.unionByName(coded.select("code", "slot", post, F.col("event_date").alias("at")), allowMissingColumns=True)
    # Records come before posts of the same time.
    order = ["at", F.col("post").isNotNull(), "record.partition", "record.offset"]
    known = F.last("record", ignorenulls=True).over(Window.partitionBy("code", "slot").orderBy(*order))
    met = events.withColumn("known", known).where("post IS NOT NULL").select("post.*", F.col("known.state").alias("state"))
    return met.unionByName(posts.where(F.col("code").isNull()), allowMissingColumns=True)


def regional_engagement(post_messages: DataFrame, postal_messages: DataFrame) -> DataFrame:
    """Posts, reposted posts and repost rate per UTC day and state; each post with a time counts in one row.

    The state comes from postal records, each in force from its message's time until the next one of its code.
    Posts write codes as text, so ``02134`` is the record's 2134; other text than digits matches none.
    """
    posts = parse_posts(post_messages, fields=("event_date", "id", "retweetCount", "Zipcode")).where(F.col("event_date").isNotNull())
    code = F.when(F.col("Zipcode").rlike("^[0-9]+$"), F.col("Zipcode").try_cast("int"))
    posts = posts.select("event_date", "id", repost_flag(F.col("retweetCount")).alias("reposted"), code.alias("code"))
    records = parse_payloads(postal_messages, POSTAL_SCHEMA, (*MESSAGE_ID, "timestamp"))
    records = distinct_messages(records.select(*MESSAGE_ID, F.col("Zipcode").alias("code"), F.col("timestamp").alias("since"), F.col("State").alias("state")))
    totals = state_in_force(posts, records).groupBy(utc_day("event_date").alias("event_day"), "state").agg(
        F.count("id").alias("post_count"), F.sum("reposted").cast("long").alias("reposted_count")
    )
    return totals.withColumn("repost_pct", repost_pct(F.col("reposted_count"), F.col("post_count")))
