"""Lifecycle replay of histories that are too long for one task.

Each subscription's events are numbered in order and cut into segments of bounded length. What a segment does to a
status depends only on the status it starts from, so full segments are folded from every possible status at once;
chaining those short results gives each segment's real start, and all segments are then folded in parallel.

An idempotency key that occurs in several segments is a duplicate only if an earlier segment applied it. That is
first assumed, then compared with the outcomes, and the fold is repeated for the subscriptions in which they differ. Outcomes
depend only on earlier events, so there is one such result, and every round settles at least one more segment.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import constants as C
from ..session import stored
from . import lifecycle as L
from .ordering import global_rank

SEGMENT = 20_000
SUB = "subscription_id"


def replay_segments(events: DataFrame, subscriptions: DataFrame | None = None, length: int = SEGMENT) -> DataFrame:
    """One row per event with its `seq`, outcome, statuses around it and all its columns, as `replay_rows` gives.

    `events` are valid wide rows, one per position. Without `subscriptions` every history starts from nothing.
    """
    ranked = global_rank(events, [SUB], list(L.ORDER), "seq")
    ranked = stored(ranked.withColumn("_segment", F.floor((F.col("seq") - 1) / length)), "replay-segments")
    begin = None if subscriptions is None else subscriptions.select(F.col("id").alias(SUB), F.col("status").alias("_begin"))
    keyed = ranked.where("idempotency_key is not null").select(SUB, "idempotency_key", "seq", "_segment")
    spread = keyed.groupBy(SUB, "idempotency_key").agg(F.min("_segment").alias("_first"), F.max("_segment").alias("_last"))
    repeats = stored(keyed.join(spread.where("_first < _last"), [SUB, "idempotency_key"]), "replay-repeats")
    taken = repeats.where("_segment > _first").select(SUB, "seq")
    unsettled, settled = ranked, []
    while True:
        flagged = unsettled.join(taken.withColumn("in_ledger", F.lit(True)), [SUB, "seq"], "left") \
            .withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
        rows = stored(_fold(flagged, begin, length), "replay-outcomes")
        applied = (repeats.join(rows.where("outcome = 'applied'").select(SUB, "seq"), [SUB, "seq"], "left_semi")
                   .groupBy(SUB, "idempotency_key").agg(F.min("_segment").alias("_applied")))
        found = stored(repeats.join(applied, [SUB, "idempotency_key"]).where("_segment > _applied").select(SUB, "seq"),
                       "replay-taken")
        changed = stored(taken.exceptAll(found).union(found.exceptAll(taken)).select(SUB).distinct(), "replay-changed")
        if changed.isEmpty():
            return reduce(DataFrame.unionByName, settled, rows)
        settled.append(rows.join(changed, SUB, "left_anti"))
        unsettled, taken = (df.join(changed, SUB, "left_semi") for df in (ranked, found))


def _fold(events: DataFrame, begin: DataFrame | None, length: int) -> DataFrame:
    """Every segment folded from its real start."""
    def with_begin(df: DataFrame) -> DataFrame:
        return df.withColumn("_begin", F.lit(None).cast("string")) if begin is None else df.join(begin, SUB, "left")

    steps = events.groupBy(SUB, "_segment").agg(F.sort_array(F.collect_list(
        F.struct("seq", "event_type", "idempotency_key", "in_ledger"))).alias("_steps"))
    full = steps.where(F.size("_steps") == length).select(SUB, "_segment", L.ends_by_start("_steps").alias("_ends"))
    chains = with_begin(full.groupBy(SUB).agg(F.sort_array(F.collect_list(F.struct("_segment", "_ends"))).alias("_chain")))
    starts = chains.select(SUB, F.posexplode(L.chain_statuses("_chain", "_begin")).alias("_before", "_start")) \
        .select(SUB, (F.col("_before") + 1).cast("bigint").alias("_segment"), "_start")
    whole = with_begin(events.groupBy(SUB, "_segment").agg(F.collect_list(L.event_struct()).alias("_evs")))
    rows = whole.join(starts, [SUB, "_segment"], "left") \
        .withColumn("s_status", F.when(F.col("_segment") == 0, F.col("_begin")).otherwise(F.col("_start"))) \
        .withColumn("s_amount_usd", F.lit(None).cast("decimal(10,2)"))
    rows = rows.select(SUB, "_segment", F.posexplode(L.outcomes()).alias("_place", "x"))
    return rows.select(SUB, (F.col("_segment") * length + F.col("_place") + 1).cast("bigint").alias("seq"), "x.e.*", "x.o.*") \
        .drop("amount_after")


def snapshot_of(applied: DataFrame) -> DataFrame:
    """The subscriptions table that applied events build from nothing: one row per id with a new_subscription.

    Only latest values are taken, so a long history is combined before the shuffle.
    """
    kind = F.col("event_type")

    def latest(types: tuple[str, ...], **values) -> F.Column:
        return F.max(F.when(kind.isin(*types), F.struct("seq", *[v.alias(n) for n, v in values.items()])))

    at = F.col("occurred_at")
    expiry = F.when(kind == "new_subscription", F.col("expires_at")).otherwise(F.col("new_expiry"))
    g = applied.groupBy(SUB).agg(
        latest(("new_subscription",), customer=F.lower("customer_id"), at=at, auto=F.col("auto_renew")).alias("n"),
        latest(("new_subscription", "renewal"), plan=F.col("plan"), amount=F.col("amount_usd")).alias("p"),
        latest(("new_subscription", "renewal", "extension"), expiry=expiry).alias("d"),
        latest(("new_subscription", "cancellation", "extension"), at=F.when(kind == "cancellation", at)).alias("c"),
        latest(C.EVENT_TYPES, status=F.col("status_after")).alias("s"),
        latest(tuple(t for t in C.EVENT_TYPES if t != "refund"), at=at).alias("u"))
    return g.where("n is not null").select(
        F.col(SUB).alias("id"), F.col("n.customer").alias("customer_id"), "p.plan", "s.status",
        F.col("n.at").alias("started_at"), F.col("d.expiry").alias("expires_at"), F.col("c.at").alias("cancelled_at"),
        F.col("p.amount").alias("amount_usd"), F.col("n.auto").alias("auto_renew"), F.col("n.at").alias("created_at"),
        F.col("u.at").alias("updated_at"))
