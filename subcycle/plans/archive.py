"""Jobs over the archived topics, which hold what happened before the messages that are still on the topics.

A monitoring probe may own a large share of the archive, so its events are replayed in segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import events as E
from ..operators.segments import replay_segments, snapshot_of
from ..session import output_dir, utc
from ..sources import schemas as S
from ..sources.tables import read_table, read_version, write_version
from ..sources.topics import only_event_topics
from . import lifecycle as P

COMPARED = ("amount_usd", "auto_renew", "cancelled_at", "customer_id", "expires_at", "plan", "started_at", "status")


def archived_applied(spark: SparkSession, base: str) -> DataFrame:
    """Events of the archive that apply when it is replayed from nothing."""
    messages = only_event_topics(read_table(utc(spark), base, "archived_messages"))
    events = E.keep_after_dedup(E.wide(E.decode_validated(messages), "valid"), "valid")
    return replay_segments(events).where("outcome = 'applied'")


def archive_rebuild(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Recovery drill: rebuild the subscriptions table from the archive and compare it with the stored one.

    The rebuilt table is written as a version of its own; the stored one is only read.
    """
    root = output_dir(spark, "archive_rebuild", out_dir)
    write_version(snapshot_of(archived_applied(spark, base)), root, "subscriptions", "rebuilt")
    new = read_version(spark, root, "subscriptions", S.SUBSCRIPTIONS, "rebuilt").alias("new")
    old = read_table(spark, base, "subscriptions").alias("old")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]))
    both = F.col("new.id").isNotNull() & F.col("old.id").isNotNull()
    finding = (F.when(F.col("old.id").isNull(), "only_rebuilt").when(F.col("new.id").isNull(), "only_stored")
               .when(F.size(differing) == 0, "equal").otherwise("different"))
    return new.join(old, F.col("new.id") == F.col("old.id"), "full_outer").select(
        F.coalesce("new.id", "old.id").alias("id"), finding.alias("finding"),
        F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("differing"),
        F.col("new.status").alias("rebuilt_status"), F.col("old.status").alias("stored_status"))


def _earned_cents(until: Column) -> Column:
    """Cents earned by an instant: the elapsed part of the term times the amount, rounded half-even, exactly."""
    passed = F.least(F.greatest(F.unix_micros(until) - F.col("_from"), F.lit(0)), F.col("_to") - F.col("_from"))
    share = F.struct((F.col("_cents").cast("decimal(12,0)") * passed.cast("decimal(20,0)")).alias("n"),
                     (F.col("_to") - F.col("_from")).cast("decimal(20,0)").alias("d"))
    whole = F.floor(share["n"] / share["d"])
    # Division keeps a few decimals only, so the remainder decides about the last cent.
    whole = F.when(whole * share["d"] > share["n"], whole - 1).otherwise(whole)
    twice = (share["n"] - whole * share["d"]) * 2
    up = (twice > share["d"]) | ((twice == share["d"]) & (whole % 2 == 1))
    return (whole + up.cast("int")).cast("bigint")


def earnings_by_month(charges: DataFrame) -> DataFrame:
    """`month, charged_usd, earned_usd, deferred_usd` of charges with `occurred_at, amount_usd, term_start, term_end`."""
    month = lambda t: F.trunc(F.to_date(t), "month")
    terms = charges.select(
        month(F.col("occurred_at")).alias("_charged"), month(F.col("term_start")).alias("_first"),
        month(F.col("term_end")).alias("_last"), (F.col("amount_usd") * 100).cast("bigint").alias("_cents"),
        F.unix_micros("term_start").alias("_from"), F.unix_micros("term_end").alias("_to"))
    earning = terms.where("_to > _from").withColumn("month", F.explode(F.expr("sequence(_first, _last, interval 1 month)")))
    starts, ends = F.col("month").cast("timestamp"), F.add_months("month", 1).cast("timestamp")
    none = F.lit(0).cast("bigint")
    empty = terms.where("_to <= _from")
    parts = [earning.select("month", none.alias("charged"), (_earned_cents(ends) - _earned_cents(starts)).alias("earned")),
             empty.select(F.col("_first").alias("month"), none.alias("charged"), F.col("_cents").alias("earned")),
             empty.select(F.col("_last").alias("month"), none.alias("charged"), none.alias("earned")),
             terms.select(F.col("_charged").alias("month"), F.col("_cents").alias("charged"), none.alias("earned"))]
    sums = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).groupBy("month").agg(
        F.sum(F.col("charged").cast("decimal(22,0)")).alias("charged"), F.sum(F.col("earned").cast("decimal(22,0)")).alias("earned"))
    # One row per month from here on.
    gap = F.lead("month").over(Window.orderBy("month"))
    filled = sums.withColumn("_next", F.coalesce(F.add_months(gap, -1), F.col("month"))).select(
        F.explode(F.expr("sequence(month, _next, interval 1 month)")).alias("_month"), "month", "charged", "earned")
    own = F.col("_month") == F.col("month")
    value = lambda c: F.when(own, F.col(c)).otherwise(0)
    usd = lambda c: (c / 100).cast("decimal(20,2)")
    deferred = F.sum(value("charged") - value("earned")).over(Window.orderBy("_month"))
    return filled.select(F.col("_month").alias("month"), usd(value("charged")).alias("charged_usd"),
                         usd(value("earned")).alias("earned_usd"), usd(deferred).alias("deferred_usd"))


def earned_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Finance close: charged, earned and still deferred revenue per month, over the archive and the topics.

    A charge earns its amount evenly over the term that it paid for.
    """
    kinds = ("new_subscription", "renewal")
    first = F.col("event_type") == "new_subscription"
    terms = [rows.where(F.col("event_type").isin(*kinds)).select(
        "occurred_at", "amount_usd", F.when(first, F.col("occurred_at")).otherwise(F.col("previous_expiry")).alias("term_start"),
        F.when(first, F.col("expires_at")).otherwise(F.col("new_expiry")).alias("term_end"))
        for rows in (archived_applied(spark, base), P.applied(spark, base, kinds))]
    return earnings_by_month(terms[0].unionByName(terms[1]))
