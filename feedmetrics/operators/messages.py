"""Operators over topic message envelopes (topic, partition, offset, key, value, timestamp).

A message is identified by (topic, partition, offset). Replayed deliveries repeat
an envelope exactly, so deduplication keys on that identity alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmetrics.functions.schemas import ENVELOPE_COLUMNS, MESSAGE_ID


def distinct_messages(envelopes: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) of a frame that holds that identity.

    Rows repeating an identity are exact copies, and so is anything derived from
    them row by row, so grouping on every column equals grouping on the identity.
    Doing so keeps the deduplication a hash aggregate with a map-side partial
    step (copies are dropped before they cross the network) instead of a sort
    aggregate over ``first()`` buffers. Project the columns you need first: the
    shuffle then carries only those.
    """
    missing = set(MESSAGE_ID) - set(envelopes.columns)
    if missing:
        raise ValueError(f"frame lacks message identity columns {sorted(missing)}")
    return envelopes.distinct()


def merge_message_tables(*tables: DataFrame) -> DataFrame:
    """Union envelope tables and keep each message identity once."""
    frames = [t.select(*ENVELOPE_COLUMNS) for t in tables]
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return distinct_messages(merged)


def unseen_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Distinct incoming messages whose identity the existing table does not hold yet.

    Messages are immutable, so an upsert is an insert of unseen identities. The
    anti-join shuffles only the identity columns of the existing table.
    """
    known = existing.select(*MESSAGE_ID)
    return distinct_messages(incoming).join(known, list(MESSAGE_ID), "left_anti")


def messages_of_topics(envelopes: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Messages of the named topics; the filter reaches the Parquet scan."""
    names = list(topics)
    return envelopes.where(F.col("topic").isin(names))


def message_values(envelopes: DataFrame) -> DataFrame:
    """Payload text of each distinct message, one column ``value``; NULL and empty kept."""
    ids = list(MESSAGE_ID)
    return distinct_messages(envelopes.select(*ids, F.col("value").cast("string").alias("value"))).select("value")


def topic_listing(envelopes: DataFrame, topic: str = "feed-posts") -> DataFrame:
    """Every distinct message of one topic with topic, key, value, offset and partition."""
    one_topic = messages_of_topics(envelopes.select("topic", "partition", "offset", "key", "value"), [topic])
    return distinct_messages(one_topic).select("topic", "key", "value", "offset", "partition")
