"""Producer-side queries: encoding typed events as keyed messages and writing them to topic folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as C
from ..operators import encode as ENC
from ..operators.ordering import global_rank
from ..session import output_dir
from ..sources.topics import read_topics, write_topics
from .messages import valid_events_once


def encoded_events(spark: SparkSession, base: str, n: int = C.DEFAULT_PARTITIONS) -> DataFrame:
    """The valid typed events (one per event id) as keyed messages with a key-hash partition."""
    return ENC.encode(valid_events_once(spark, base), n)


def event_encode(spark: SparkSession, base: str) -> DataFrame:
    return encoded_events(spark, base).select("event_id", "topic", "key", "value")


def sink(messages: DataFrame, folder: str) -> DataFrame:
    """Number each (topic, partition) from offset 0 in event order, write per topic, and read back."""
    ranked = global_rank(messages, ["topic", "partition"], ["occurred_at", "event_id"], "_n")
    out = ranked.select("topic", "key", "value", "partition", (F.col("_n") - 1).alias("offset"),
                        F.col("occurred_at").alias("timestamp"))
    write_topics(out, folder)
    return read_topics(messages.sparkSession, folder)


def publish_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Producer job: keyed messages of the typed events, written to their event topics."""
    msgs = encoded_events(spark, base)
    sink(msgs, f"{output_dir(spark, 'publish_events', out_dir)}/topics")
    return msgs.select("topic", "key", "value", "partition")


def topic_sink(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write encoded events to topic folders and return what was written, read back."""
    back = sink(encoded_events(spark, base), f"{output_dir(spark, 'topic_sink', out_dir)}/topics")
    return back.select("topic", "key", "value", "partition", "offset")
