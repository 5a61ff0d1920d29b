"""The ingest job as a restartable stream.

Each micro-batch replays the subscriptions that it touches over all their events, old and new, so a late event is judged
at its place. Their histories are kept in buckets (see `buckets`), of which a batch reads and writes only those it
touches. The new version is committed before the stream commits its offsets, and is named by the batch: a batch that runs
again after a failure replaces its own version, so nothing is lost or counted twice.

Histories are moved and written again with every batch, so they keep of each event only what a replay needs. The whole
messages are written once, as received, and so are the stored subscriptions that the stream starts from.

The operational tables follow from all three. `publish` writes them as the batch ingest does, and they equal its
tables, whatever the batch boundaries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import constants as C
from ..functions import keys as K
from ..operators import lifecycle as L
from ..plans import lifecycle as P
from ..session import stored, utc
from ..sources.schemas import MESSAGE, SUBSCRIPTIONS
from ..sources.tables import commit, committed_text, committed_versions, publish_once, read_table
from ..sources.topics import only_event_topics, stream_source
from . import windows
from .buckets import Buckets

SUB = "subscription_id"
LAYOUT = "slim histories"
INVALID = ("topic string, partition int, offset bigint, event_id string, subscription_id string, event_type string, "
           "key binary, value binary, timestamp timestamp, _errors string")
EVENT = ("occurred_at timestamp, event_id string, topic string, partition int, offset bigint, event_type string, idempotency_key string, "
         "amount_usd decimal(10,2), timestamp timestamp, content bigint, in_ledger boolean")
OUTCOME = "outcome string, status_before string, status_after string, amount_after decimal(10,2)"
HISTORIES = (f"subscription_id string, s_row bigint, s_status string, s_amount_usd decimal(10,2), "
             f"z array<struct<e: struct<{EVENT}>, o: struct<{OUTCOME}>>>")


def _version(batch_id: int) -> str:
    """Versions follow the batches; 0 is the state before the first."""
    return f"{batch_id + 1:012d}"


def _outcomes(histories: DataFrame) -> DataFrame:
    return histories.select(F.inline(F.arrays_zip(F.col("z.e.timestamp"), F.col("z.o.outcome"))).alias("timestamp", "outcome"))


class StreamIngest:
    """One streaming ingest under the folder `root`: histories per subscription, invalid messages and window counts.

    `base` holds the stored subscriptions and the ledger that the stream starts from.
    """

    def __init__(self, spark: SparkSession, base: str, root: str, as_of: datetime | None = None, buckets: int = 64):
        self.spark, self.base, self.root, self.as_of = utc(spark), base, root.rstrip("/"), as_of
        self.state = f"{self.root}/state"
        self.histories = Buckets(spark, self.state, "histories", [SUB], HISTORIES, buckets)
        self.ledger = Buckets(spark, self.state, "ledger_keys", ["key"], "key binary", buckets)
        self.invalid = Buckets(spark, self.state, "invalid", P.POS, INVALID, buckets)
        if not committed_versions(spark, self.state, "begun"):
            every = list(range(buckets))
            # Ids may repeat, so rows are numbered.
            rows = read_table(spark, base, "subscriptions").where("id is not null").select(*[F.col(c).alias(f"s_{c}") for c in L.SNAPSHOT_COLUMNS])
            publish_once(rows.withColumn("s_row", F.monotonically_increasing_id()), f"{self.state}/subscriptions", compression="zstd")
            no_events = F.array().cast(self.histories.schema["z"].dataType).alias("z")
            self.histories.replace(self._subscriptions().select(F.col("s_id").alias(SUB), "s_row", "s_status", "s_amount_usd", no_events),
                                   _version(-1), every)
            keys = read_table(spark, base, "transactions").where("idempotency_key is not null").select(K.packed("idempotency_key").alias("key"))
            self.ledger.replace(keys, _version(-1), every)
            commit(spark, self.state, "begun", _version(-1), LAYOUT)
        elif committed_text(spark, self.state, "begun", _version(-1)) != LAYOUT:
            raise ValueError(f"{self.state} was begun with another layout")

    def _subscriptions(self) -> DataFrame:
        """The stored subscriptions that the stream started from."""
        types = {f.name: f.dataType.simpleString() for f in StructType.fromDDL(SUBSCRIPTIONS)}
        columns = ", ".join(f"s_{c} {types[c]}" for c in L.SNAPSHOT_COLUMNS)
        return self.spark.read.schema(f"{columns}, s_row bigint").parquet(f"{self.state}/subscriptions")

    def _received(self, versions: list[str]) -> DataFrame:
        """The parsed messages of some micro-batches."""
        schema = P.parsed_messages(self.spark.createDataFrame([], MESSAGE)).schema
        folders = [f"{self.state}/received/{v}" for v in versions]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch."""
        version = _version(batch_id)
        publish_once(P.parsed_messages(only_event_topics(batch), self.as_of), f"{self.state}/received/{version}", compression="zstd")
        messages = self._received([version])
        valid = P.valid_events(messages)
        # Only the keys are compared with the ledger; the events are moved once, to their subscriptions.
        keys = valid.where("idempotency_key is not null").select(SUB, K.packed("idempotency_key").alias("key"))
        known = keys.join(self.ledger.read(only=self.ledger.touched(keys)), "key", "left_semi")
        at = self.histories.touched(valid)
        held = self.histories.read(version, at)
        self.histories.replace(L.replay_more(held, valid, known=known), version, at, grouped=True)
        invalid = self.invalid.add_new(P.invalid_positions(messages), version)

        # Subscriptions without new events are in both states of their bucket and cancel out.
        changes = windows.changes([(_outcomes(held), -1), (_outcomes(self.histories.read(only=at)), 1),
                                   (invalid.withColumn("outcome", F.lit("invalid")), 1)])
        publish_once(changes, f"{self.root}/changes/{version}")

    def result(self) -> P.Ingest:
        """What has been ingested so far, with the same outcomes and tables as one batch over all of it."""
        taken = [v for v in committed_versions(self.spark, self.state, "histories") if v > _version(-1)]
        begun = self._subscriptions().withColumn(SUB, F.col("s_id"))
        groups = self.histories.read().drop("s_status", "s_amount_usd").join(begun, [SUB, "s_row"], "left")
        groups = L.complete(groups, P.valid_events(self._received(taken)), carry=("value",))
        groups = stored(groups, "ingested", compression="zstd")  # each table reads it
        return P.Ingest(self.spark, self.base, self.as_of, groups=L.with_snapshot(groups), invalid=self.invalid.read())

    def outcomes(self) -> DataFrame:
        return P.Ingest(self.spark, self.base, self.as_of, groups=self.histories.read(), invalid=self.invalid.read()).outcomes()

    def publish(self) -> dict[str, str]:
        """Write the operational tables and the dead-letter topics under `root`/tables, as of the last micro-batch."""
        return self.result().write(f"{self.root}/tables", committed_versions(self.spark, self.state, "histories")[-1])


def run_ingest_stream(spark: SparkSession, source: DataFrame, base: str, root: str, as_of: datetime | None = None,
                      available_now: bool = True, buckets: int = 64) -> StreamIngest:
    """Run (or resume) the streaming ingest of `source`: all that is there now, or on and on every 30 seconds."""
    job = StreamIngest(spark, base, root, as_of, buckets)
    writer = source.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{job.root}/_checkpoint")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{C.STATS_SECONDS} seconds")).start()
    if available_now:
        query.awaitTermination()
    return job


def ingest_stream_from_folder(spark: SparkSession, folder: str, base: str, root: str, files_per_trigger: int | None = None,
                              as_of: datetime | None = None, buckets: int = 64) -> StreamIngest:
    """Streaming ingest of message files dropped into `folder`, all new ones at once or a few at a time."""
    return run_ingest_stream(spark, stream_source(spark, folder, files_per_trigger), base, root, as_of, buckets=buckets)
