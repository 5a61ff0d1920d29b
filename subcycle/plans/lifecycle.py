"""Lifecycle queries and the ingest job built on the replay.

The ingest job reads the event topics, the stored snapshot and the prior ledger; decodes and validates
every message; replays each subscription (one shuffle on subscription id) and writes new committed
versions of subscriptions, transactions, lifecycle_events and dlq_events, plus the `.dlq` topics. The
replay result is checkpointed once in the shared folder so the five writes do not recompute it, and a
rerun over the same input writes identical versions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import constants as C
from ..functions import jsonv as J
from ..functions import keys as K
from ..operators import events as E
from ..operators import lifecycle as L
from ..operators.ordering import global_rank
from ..session import output_dir, shared_dir, stored, utc
from ..sources import schemas as S
from ..sources.tables import read_table, read_version, write_version
from ..sources.topics import read_topics, topic_source, write_topics

POS = list(E.POSITION)
OUTCOME_COLUMNS = [*POS, "event_id", "subscription_id", "event_type", "outcome", "status_before", "status_after"]


def replay(spark: SparkSession, base: str, with_ledger: bool = False, keep_unmatched: bool = False,
           as_of: datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Replay groups for the tables under `base` (see `operators.lifecycle.replay_groups`)."""
    spark = utc(spark)
    tx = read_table(spark, base, "transactions") if with_ledger else None
    return L.replay_from_messages(topic_source(spark, base), read_table(spark, base, "subscriptions"), tx,
                                  as_of, keep_unmatched, carry)


def applied(spark: SparkSession, base: str, types: tuple[str, ...] | None = None) -> DataFrame:
    rows = L.replay_rows(replay(spark, base)).filter(F.col("outcome") == "applied")
    return rows.filter(F.col("event_type").isin(*types)) if types else rows


def resolve_transition(spark: SparkSession, base: str) -> DataFrame:
    """The lifecycle rules: for each status and event type, whether the step is allowed and where it leads, and
    how many history rows took it. A refund leaves the status as it is, shown as a null new status."""
    steps = [(s, e, (s, e) in C.TRANSITIONS, None if e == "refund" else C.TRANSITIONS.get((s, e)))
             for s in (None, *C.STATUSES) for e in C.EVENT_TYPES]
    rules = spark.createDataFrame(steps, "current_status string, event_type string, is_valid boolean, new_status string")
    taken = read_table(spark, base, "lifecycle_events").groupBy(
        F.col("previous_status").alias("_status"), F.col("event_type").alias("_type")).agg(F.count("*").alias("_n"))
    step = F.concat(F.coalesce("current_status", F.lit("no subscription")), F.lit(" -> "), "event_type")
    return rules.join(taken, rules["current_status"].eqNullSafe(taken["_status"]) & (F.col("event_type") == F.col("_type")), "left") \
        .select("current_status", "event_type", "is_valid", "new_status",
                F.concat(F.when(F.col("is_valid"), "allowed: ").otherwise("not allowed: "), step).alias("reason"),
                F.coalesce("_n", F.lit(0)).cast("bigint").alias("recorded"))


def lifecycle_replay(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    rows = L.replay_rows(replay(spark, base, as_of=as_of))
    return rows.select(*POS, "subscription_id", "seq", "event_id", "event_type", "occurred_at", "outcome",
                       "status_before", "status_after")


def subscription_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The current subscriptions table: the stored snapshot with every applied event folded in."""
    snap = L.snapshot(replay(spark, base, keep_unmatched=True))
    root = output_dir(spark, "subscription_snapshot", out_dir)
    write_version(snap, root, "subscriptions", "current")
    return read_version(spark, root, "subscriptions", S.SUBSCRIPTIONS)


def transaction_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    return L.ledger(L.applied_rows(replay(spark, base)))


def transaction_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Ledger rows of the applied events; the transactions table is written with them appended once."""
    new = transaction_ledger_rows(spark, base)
    prior = read_table(spark, base, "transactions")
    root = output_dir(spark, "transaction_ledger", out_dir)
    write_version(append_new(prior, new, "id"), root, "transactions", "current")
    return new


def lifecycle_log_rows(spark: SparkSession, base: str) -> DataFrame:
    return L.lifecycle_log(L.applied_rows(replay(spark, base)))


def lifecycle_log(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """History rows of the applied events; lifecycle_events is written with them appended once."""
    new = lifecycle_log_rows(spark, base)
    prior = read_table(spark, base, "lifecycle_events")
    root = output_dir(spark, "lifecycle_log", out_dir)
    write_version(append_numbered(prior, history_table_rows(new)), root, "lifecycle_events", "current")
    return new


def history_table_rows(log: DataFrame) -> DataFrame:
    """History rows in the table's shape: the per-subscription number becomes a table-wide stable id."""
    return log.select(K.stable_bigint_id(F.lit("history"), F.col("subscription_id"), F.col("id")).alias("id"),
                      "subscription_id", "customer_id", "event_type", "previous_status", "new_status",
                      "performed_by", "notes", "event_payload", "created_at")


def append_new(prior: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Prior rows plus the new rows whose key is not stored yet (a stored row wins), so reruns add nothing.

    Of new rows with one key, as when an event was sent again, the smallest is added.
    """
    others = [c for c in prior.columns if c != key]
    new = new.groupBy(key).agg(F.min(F.struct(*others)).alias("_row")).select(key, "_row.*")
    fresh = new.join(prior.select(F.col(key).alias("_k")), new[key] == F.col("_k"), "left_anti")
    return prior.unionByName(fresh.select(*prior.columns))


# ---------------------------------------------------------------- the ingest job

def append_numbered(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Prior rows plus the new ones, whose `id` is a hash. None is lost if hashes are equal: all but the first row take another
    id, in a fixed order, so a rerun finds its rows stored and adds nothing."""
    others = [c for c in prior.columns if c != "id"]
    rows = new.groupBy("id").agg(F.sort_array(F.collect_set(F.struct(*others))).alias("_rows")).select("id", F.posexplode("_rows").alias("_at", "_row"))
    rows = rows.withColumn("id", F.when(F.col("_at") == 0, F.col("id")).otherwise(K.stable_bigint_id(F.lit("again"), F.col("id"), F.col("_at"))))
    return prior.unionByName(rows.select("id", "_row.*").join(prior.select("id"), "id", "left_anti").select(*prior.columns))


def parsed_messages(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The messages' typed event columns, `valid`, and in `_raw` what a dead letter tells of a message that isn't."""
    parsed = E.decode_validated(messages, as_of)
    raw = F.struct(F.col("_s_event_id").alias("event_id"), F.lower("_s_subscription_id").alias("subscription_id"),
                   F.col("_etype").alias("event_type"), F.array_join("error_fields", ",").alias("_errors"))
    return parsed.withColumn("_raw", F.when(~F.col("valid"), raw)).select(E.wide(parsed, "value", "valid").columns + ["_raw"])


def received(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The messages, parsed once and stored (see `parsed_messages`)."""
    return stored(parsed_messages(messages, as_of), "received", compression="zstd")


def valid_events(messages: DataFrame) -> DataFrame:
    """The valid ones of parsed messages. `content` tells apart different messages that claim the same position."""
    return messages.where("valid").drop("valid", "_raw").withColumn("content", F.xxhash64("value", "key", "timestamp"))


def invalid_positions(messages: DataFrame) -> DataFrame:
    """Distinct positions that fail validation, with the payload's own ids, raw bytes and fault list."""
    bad = messages.where("not valid").select(*POS, "_raw.event_id", "_raw.subscription_id", "_raw.event_type", "key", "value",
                                             "timestamp", "_raw._errors")
    return E.distinct_positions(bad)


class Ingest:
    """One ingest run: outcomes of every event-topic position and the tables they produce."""

    def __init__(self, spark: SparkSession, base: str, as_of: datetime | None = None, checkpoint: bool = True,
                 messages: DataFrame | None = None, groups: DataFrame | None = None,
                 invalid: DataFrame | None = None):
        self.spark = utc(spark)
        shared_dir(self.spark)
        self.base = base
        self.as_of = as_of
        if groups is None:
            messages = topic_source(self.spark, base) if messages is None else messages
            parsed = received(messages, as_of)
            invalid = invalid_positions(parsed)
            ev = L.flag_ledger(valid_events(parsed), read_table(self.spark, base, "transactions"))
            groups = L.replay_groups(ev, read_table(self.spark, base, "subscriptions"), keep_unmatched=True,
                                     carry=("value",))
            groups = groups.checkpoint(eager=True) if checkpoint else groups
        self.invalid = invalid
        self.groups = groups
        self.rows = L.replay_rows(self.groups)

    def outcomes(self) -> DataFrame:
        bad = self.invalid.select(*POS, "event_id", "subscription_id", "event_type",
                                  F.lit("invalid").alias("outcome"), F.lit(None).cast("string").alias("status_before"),
                                  F.lit(None).cast("string").alias("status_after"))
        return self.rows.select(*OUTCOME_COLUMNS).unionByName(bad)

    def outcome_times(self) -> DataFrame:
        """Outcome of every position with its message time, for windowed statistics."""
        bad = self.invalid.select(*POS, "timestamp", F.lit("invalid").alias("outcome"))
        return self.rows.select(*POS, "timestamp", "outcome").unionByName(bad)

    def dead_letters(self) -> DataFrame:
        """Invalid and lifecycle-rejected positions, routed by the topic they were read from."""
        rejected = self.rows.filter(F.col("outcome") == "rejected")
        _, _, reason = L.resolve_transition(F.col("status_before"), F.col("event_type"))
        rej = rejected.select(F.col("topic").alias("source_topic"), "partition", "offset", "key", "value",
                              "timestamp", F.concat(F.lit("rejected: "), reason).alias("error_reason"))
        inv = self.invalid.select(F.col("topic").alias("source_topic"), "partition", "offset", "key", "value",
                                  "timestamp", F.concat(F.lit("invalid: "), F.col("_errors")).alias("error_reason"))
        both = rej.unionByName(inv)
        return both.select("source_topic", "partition", "offset",
                           F.concat("source_topic", F.lit(C.DLQ_SUFFIX)).alias("dlq_topic"),
                           J.lenient_text(F.col("value")).alias("event_payload"), "error_reason",
                           F.lit(0).alias("retry_count"), F.lit(False).alias("resolved"),
                           "key", "value", "timestamp")

    def snapshot(self) -> DataFrame:
        return L.snapshot(self.groups)

    def ledger(self) -> DataFrame:
        return L.ledger(L.applied_rows(self.groups))

    def history(self) -> DataFrame:
        return L.lifecycle_log(L.applied_rows(self.groups))

    def dlq_table_rows(self, dl: DataFrame) -> DataFrame:
        return dl.select(K.stable_bigint_id(F.lit("dlq"), F.col("source_topic"), F.col("partition"),
                                            F.col("offset")).alias("id"),
                         "source_topic", "event_payload", "error_reason", "retry_count", "resolved",
                         F.col("timestamp").alias("created_at"))

    def dlq_messages(self, dl: DataFrame) -> DataFrame:
        """Dead letters as messages on `<topic>.dlq`, keyed as the original, numbered from offset 0."""
        msgs = dl.select(F.col("dlq_topic").alias("topic"), "key", "value", "partition",
                         F.col("offset").alias("_src"), "timestamp")
        msgs = global_rank(msgs, ["topic", "partition"], ["_src"], "_n")
        return msgs.select("topic", "key", "value", "partition", (F.col("_n") - 1).alias("offset"), "timestamp")

    def write(self, root: str, version: str = "current") -> dict[str, str]:
        """Write the four tables, the dead-letter table and topics as committed versions under `root`."""
        base, spark = self.base, self.spark
        dl = self.dead_letters()
        paths = {
            "subscriptions": write_version(self.snapshot(), root, "subscriptions", version),
            "transactions": write_version(append_new(read_table(spark, base, "transactions"), self.ledger(), "id"),
                                          root, "transactions", version),
            "lifecycle_events": write_version(
                append_numbered(read_table(spark, base, "lifecycle_events"), history_table_rows(self.history())),
                root, "lifecycle_events", version),
            "dlq_events": write_version(append_numbered(read_table(spark, base, "dlq_events"), self.dlq_table_rows(dl)), root, "dlq_events", version),
        }
        write_topics(self.dlq_messages(dl), f"{root}/dlq_topics")
        paths["dlq_topics"] = f"{root}/dlq_topics"
        return paths


def ingest_batch(spark: SparkSession, base: str, out_dir: str | None = None,
                 as_of: datetime | None = None) -> DataFrame:
    """Backfill: replay the topics over the stored tables, write the new versions, return every outcome."""
    job = Ingest(spark, base, as_of)
    job.write(output_dir(spark, "ingest_batch", out_dir))
    return job.outcomes()


def dlq_route(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Invalid and rejected messages sent to `<topic>.dlq` and appended to dlq_events."""
    job = Ingest(spark, base)
    dl = job.dead_letters()
    root = output_dir(spark, "dlq_route", out_dir)
    write_topics(job.dlq_messages(dl), f"{root}/dlq_topics")
    write_version(append_numbered(read_table(job.spark, base, "dlq_events"), job.dlq_table_rows(dl)), root,
                  "dlq_events", "current")
    return dl.drop("key", "value", "timestamp")


def audit_sink(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Each history row of the applied events as a JSON message keyed by subscription on the audit topic."""
    log = lifecycle_log_rows(spark, base)
    value = F.to_json(F.struct("subscription_id", "id", "customer_id", "event_type", "previous_status",
                               "new_status", "performed_by", J.iso_text(F.col("created_at")).alias("created_at"),
                               "event_payload"))
    msgs = log.select(F.lit(C.AUDIT_TOPIC).alias("topic"), F.encode("subscription_id", "UTF-8").alias("key"),
                      F.encode(value, "UTF-8").alias("value"),
                      K.key_partition(F.col("subscription_id"), C.DEFAULT_PARTITIONS).alias("partition"),
                      "created_at", "id")
    ranked = global_rank(msgs, ["topic", "partition"], ["created_at", "key", "id"], "_n")
    out = ranked.select("topic", "key", "value", "partition", (F.col("_n") - 1).alias("offset"),
                        F.col("created_at").alias("timestamp"))
    folder = f"{output_dir(spark, 'audit_sink', out_dir)}/topics"
    write_topics(out, folder)
    return read_topics(spark, folder, [C.AUDIT_TOPIC]).select("topic", "key", "value")


def upsert_touch(spark: SparkSession, base: str, as_of: datetime = datetime(2025, 4, 15, tzinfo=timezone.utc),
                 out_dir: str | None = None) -> DataFrame:
    """Merge the replayed changes into the stored snapshot, stamping each changed row with `as_of`."""
    groups = replay(spark, base, keep_unmatched=True)
    stamp = F.lit(as_of).cast("timestamp")
    changes = groups.filter(F.col("has_row") & (F.col("applied_count") > 0)).select(
        "snapshot.*", F.col("s_id").isNotNull().alias("_stored"), F.col("s_created_at").alias("_s_created"))
    before = read_table(spark, base, "subscriptions")
    kept = before.join(changes.select(F.col("id").alias("_cid")), before["id"] == F.col("_cid"), "left_anti")
    merged = changes.select(
        "id", "customer_id", "plan", "status", "started_at", "expires_at", "cancelled_at", "amount_usd",
        "auto_renew", F.when(F.col("_stored"), F.col("_s_created")).otherwise(stamp).alias("created_at"),
        stamp.alias("updated_at"))
    result = kept.unionByName(merged)
    root = output_dir(spark, "upsert_touch", out_dir)
    version = as_of.strftime("%Y%m%dT%H%M%S")
    write_version(result, root, "subscriptions", version)
    return read_version(spark, root, "subscriptions", S.SUBSCRIPTIONS)


# ---------------------------------------------------------------- dead-letter replay

def dlq_replay(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Retry unresolved dead letters: decode and validate them again and replay the ones that now pass.

    A dead letter is resolved when its event applies now or is already in the ledger; otherwise its retry
    count goes up by one and the new reason is kept. New versions are written of the dead-letter table, of the
    subscriptions that the newly applied events change, and of the ledger and the history with their rows. A
    dead letter doesn't keep its message's offset, so its ledger row names no message.
    """
    spark = utc(spark)
    shared_dir(spark)
    dlq = read_table(spark, base, "dlq_events")
    open_rows = dlq.filter(F.col("resolved") == F.lit(False))
    as_messages = open_rows.select(F.lower(F.trim("source_topic")).alias("topic"), F.lit(None).cast("binary")
                                   .alias("key"), F.encode("event_payload", "UTF-8").alias("value"),
                                   F.lit(-1).alias("partition"), F.col("id").alias("offset"),
                                   F.col("created_at").alias("timestamp"))
    parsed = E.decode_validated(as_messages)
    checks = E.keep_after_dedup(parsed.select(*POS, F.array_join("error_fields", ",").alias("_errors"),
                                              (~F.col("valid")).alias("_bad")), "_bad")
    ev = L.flag_ledger(E.wide(parsed, "valid"), read_table(spark, base, "transactions"))
    subscriptions = read_table(spark, base, "subscriptions")
    groups = L.replay_groups(ev, subscriptions).checkpoint(eager=True)
    rows = L.replay_rows(groups)
    _, _, reason = L.resolve_transition(F.col("status_before"), F.col("event_type"))
    replayed = rows.select(F.col("offset").alias("_id"), "outcome",
                           F.when(F.col("outcome") == "rejected", F.concat(F.lit("rejected: "), reason))
                           .alias("_why"))
    invalid = checks.select(F.col("offset").alias("_id"), F.lit("invalid").alias("outcome"),
                            F.concat(F.lit("invalid: "), F.col("_errors")).alias("_why"))
    result = replayed.unionByName(invalid)
    j = open_rows.join(result, open_rows["id"] == result["_id"], "left")
    done = F.col("outcome").isin("applied", "duplicate")
    report = j.select("id", "source_topic", F.coalesce("outcome", F.lit("invalid")).alias("outcome"),
                      F.when(done, F.col("retry_count")).otherwise(F.coalesce(F.col("retry_count"), F.lit(0)) + 1)
                      .alias("retry_count"),
                      F.coalesce(done, F.lit(False)).alias("resolved"),
                      F.when(done, F.col("error_reason")).otherwise(F.coalesce("_why", F.col("error_reason")))
                      .alias("error_reason"))
    report = stored(report, "dead-letter-report")
    root = output_dir(spark, "dlq_replay", out_dir)
    updated = report.select(F.col("id").alias("_uid"), "retry_count", "resolved", "error_reason")
    merged = dlq.join(updated, dlq["id"] == updated["_uid"], "left").select(
        "id", "source_topic", "event_payload",
        F.coalesce(F.col("_uid").isNotNull() & F.lit(True), F.lit(False)).alias("_touched"),
        F.when(F.col("_uid").isNotNull(), updated["error_reason"]).otherwise(dlq["error_reason"]).alias("error_reason"),
        F.when(F.col("_uid").isNotNull(), updated["retry_count"]).otherwise(dlq["retry_count"]).alias("retry_count"),
        F.when(F.col("_uid").isNotNull(), updated["resolved"]).otherwise(dlq["resolved"]).alias("resolved"),
        "created_at").drop("_touched")
    write_version(merged, root, "dlq_events", "current")
    changed = groups.where("has_row and applied_count > 0").select("snapshot.*", "s_updated_at") \
        .withColumn("updated_at", F.greatest("updated_at", "s_updated_at")).drop("s_updated_at")
    write_version(subscriptions.join(changed, "id", "left_anti").unionByName(changed), root, "subscriptions", "current")
    applied_rows = L.applied_rows(groups)
    nowhere = {c: F.lit(None).cast(t) for c, t in (("kafka_offset", "bigint"), ("kafka_partition", "int"), ("kafka_topic", "string"))}
    ledger = L.ledger(applied_rows).withColumns(nowhere)
    write_version(append_new(read_table(spark, base, "transactions"), ledger, "id"), root, "transactions", "current")
    # Numbered by dead letter: the subscription's own numbers are taken by the history that is stored.
    history = L.lifecycle_log(applied_rows.withColumn("id", F.concat(F.lit("dead letter "), F.col("offset"))))
    write_version(append_numbered(read_table(spark, base, "lifecycle_events"), history_table_rows(history)), root,
                  "lifecycle_events", "current")
    return report
