"""Streaming operators: deduplication by key and a stateful low-latency lifecycle replay."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import constants as C
from ..operators import events as E
from ..operators.ordering import keep_where
from ..plans.lifecycle import received, valid_events
from ..sources.topics import only_event_topics
from .buckets import Buckets

KEPT_EVENTS = "idempotency_key string, event_id string, subscription_id string, occurred_at timestamp"


class StreamDedup:
    """The valid events of a message stream, each idempotency key once, however much later it is sent again.

    All keys seen are kept under the folder `root`, in buckets by their hash. A micro-batch is compared with the buckets of its own
    keys and adds the new ones, so its cost follows from its size and not from the age of the stream.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: datetime | None = None, buckets: int = 64):
        self.root, self.as_of = root.rstrip("/"), as_of
        self.kept = Buckets(spark, self.root, "kept_events", ["idempotency_key"], KEPT_EVENTS, buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        valid = valid_events(received(only_event_topics(batch), self.as_of)).where("idempotency_key is not null")
        self.kept.add_new(valid.select("idempotency_key", "event_id", "subscription_id", "occurred_at"), f"{batch_id:012d}")

    def run(self, messages: DataFrame) -> DataFrame:
        """Process what is available of a stream of messages, and return all events kept so far."""
        query = (messages.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.kept.read()


LIFECYCLE_OUTPUT = ("topic string, partition int, offset bigint, subscription_id string, event_id string, "
                    "event_type string, occurred_at timestamp, outcome string, status_before string, "
                    "status_after string")
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


LIFECYCLE_STATE = "status string, last long, keys array<string>"
JUDGED = LIFECYCLE_OUTPUT.replace("occurred_at timestamp", "occurred_at long")


def _judge(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one subscription's new events to its held status; events older than the last applied are late.

    The state comes and goes with the rows, many subscriptions at a time, so none of them waits for calls to the state store.
    Each event is one JSON text, before and after, as every column would be converted anew for each subscription.
    """
    events = [json.loads(e) for frame in frames for e in frame["event"]]
    events.sort(key=lambda e: (e["occurred_at"], "event_id" not in e, e.get("event_id", ""), e["topic"], e["partition"], e["offset"]))
    status, last, keys = state.get if state.exists else (events[0].get("start_status"), None, [])
    keys = dict.fromkeys(keys)
    for e in events:
        e["status_before"], at, idempotency_key = status, e["occurred_at"], e.get("idempotency_key")
        if last is not None and at < last:
            e["outcome"] = "late"
        elif idempotency_key in keys:
            e["outcome"] = "duplicate"
        elif (status, e["event_type"]) in C.TRANSITIONS:
            e["outcome"], status, last = "applied", C.TRANSITIONS[status, e["event_type"]], at
            if idempotency_key is not None:
                keys[idempotency_key] = None
        else:
            e["outcome"] = "rejected"
        e["status_after"] = status
    state.update((status, last, list(keys)))
    yield pd.DataFrame({"event": [json.dumps(e) for e in events]})


def lifecycle_stream(messages: DataFrame, subscriptions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The outcome of each event of a message stream at its arrival, with every subscription's status held in state.

    A position sent again gives no row, however late. Needs the RocksDB state store, which this sets for the session.
    """
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    parsed = E.decode_validated(only_event_topics(messages), as_of)
    rows = E.wide(parsed, "valid").select(*E.POSITION, "subscription_id", "event_id", "event_type", F.unix_micros("occurred_at").alias("occurred_at"),
                                          "idempotency_key", "valid")
    kept = keep_where(rows, "valid").dropDuplicates(list(E.POSITION))
    start = subscriptions.select(F.col("id").alias("_sid"), F.col("status").alias("start_status"))
    joined = kept.join(start, kept["subscription_id"] == start["_sid"], "left").drop("_sid")
    events = joined.select("subscription_id", F.to_json(F.struct("*")).alias("event"))
    judged = events.groupBy("subscription_id").applyInPandasWithState(_judge, "event string", LIFECYCLE_STATE, "append", GroupStateTimeout.NoTimeout)
    return judged.select(F.from_json("event", JUDGED).alias("event")).select("event.*").withColumn("occurred_at", F.timestamp_micros("occurred_at"))


def run_to_folder(stream: DataFrame, folder: str, checkpoint: str) -> None:
    """Append a stream to Parquet files until the available input is processed (restartable)."""
    q = (stream.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)
