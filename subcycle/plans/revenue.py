"""Revenue, churn and cohort reports over the replayed lifecycle.

All of them read the applied events of the replay or the per-subscription replay rows; aggregates are
plain `groupBy`s with partial aggregation, so a customer or plan holding a large share of the rows is
combined map-side before the shuffle.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import lifecycle as L
from ..operators.ordering import with_previous
from ..session import utc
from ..sources.tables import read_table
from . import lifecycle as P
from .messages import valid_events_once

WINDOW_START = date(2025, 1, 1)
WINDOW_END = date(2025, 3, 31)
MONTHS = (date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def revenue_by_channel(spark: SparkSession, base: str) -> DataFrame:
    ev = P.applied(spark, base, ("new_subscription",))
    return ev.groupBy(F.coalesce("source", F.lit("web")).alias("source")).agg(
        F.count("*").alias("new_subscriptions"), F.sum("amount_usd").cast("decimal(20,2)").alias("revenue_usd"))


def dunning_cohorts(spark: SparkSession, base: str) -> DataFrame:
    ev = P.applied(spark, base, ("renewal",))
    return ev.groupBy(_month(F.col("occurred_at")).alias("month"), "plan").agg(
        F.count("*").alias("renewals"), F.count_if(F.col("renewal_attempt") == 1).alias("first_attempt"),
        F.count_if(F.col("renewal_attempt") > 1).alias("recovered"))


def actor_class(actor: Column) -> Column:
    """Who acted, across both actor vocabularies in use: agent, user, system or other."""
    return (F.when(actor.startswith("cs_agent"), F.lit("agent"))
            .when(actor.isin("user", "customer"), F.lit("user"))
            .when(actor.isin("system", "billing_system"), F.lit("system"))
            .otherwise(F.lit("other")))


def churn_attribution(spark: SparkSession, base: str) -> DataFrame:
    ev = P.applied(spark, base, ("cancellation",))
    return ev.groupBy("reason", actor_class(F.col("cancelled_by")).alias("actor_class")).agg(
        F.count("*").alias("cancellations"))


def expiry_cohorts(spark: SparkSession, base: str) -> DataFrame:
    ev = P.applied(spark, base, ("expiry",))
    return ev.groupBy(_month(F.col("occurred_at")).alias("month"), "plan").agg(
        F.count("*").alias("expiries"), F.count_if(~F.col("auto_renew")).alias("opted_out"),
        F.count_if(F.col("auto_renew")).alias("failed_charge"))


def plan_changes(spark: SparkSession, base: str) -> DataFrame:
    """Upgrades and downgrades between consecutive applied plan-carrying events of a subscription."""
    ev = P.applied(spark, base, ("new_subscription", "renewal", "expiry"))
    tiers = F.create_map(F.lit("basic"), F.lit(0), F.lit("premium"), F.lit(1), F.lit("enterprise"), F.lit(2))
    ev = with_previous(ev.select("subscription_id", "seq", "event_id", "occurred_at", "plan"), ["subscription_id"], ["seq"], {"plan": "from_plan"})
    changed = ev.filter(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("plan")))
    up = F.try_element_at(tiers, F.col("plan")) > F.try_element_at(tiers, F.col("from_plan"))
    return changed.select("subscription_id", "event_id", "occurred_at", "from_plan", F.col("plan").alias("to_plan"),
                          F.when(up, F.lit("upgrade")).otherwise(F.lit("downgrade")).alias("direction"))


def _state_mrr(t: Column) -> Column:
    """A subscription's recurring revenue at instant t: its amount when active, else 0 (no proration)."""
    before = F.try_element_at(F.filter(F.col("z"), lambda x: (x["o"]["outcome"] == "applied")
                                       & (x["e"]["occurred_at"] < t)), F.lit(-1))
    status = F.when(before.isNotNull(), before["o"]["status_after"]).otherwise(F.col("s_status"))
    amount = F.when(before.isNotNull(), before["o"]["amount_after"]).otherwise(F.col("s_amount_usd"))
    return F.when(status == "active", amount).otherwise(F.lit(0)).cast("decimal(10,2)")


def mrr_movement(spark: SparkSession, base: str) -> DataFrame:
    """Monthly MRR bridge: starting, new, expansion, contraction, churned and ending MRR."""
    g = P.replay(spark, base, keep_unmatched=True)
    instants = [F.lit(datetime(d.year, d.month, d.day, tzinfo=timezone.utc)).cast("timestamp") for d in MONTHS]
    mrr = g.select(F.array(*[_state_mrr(t) for t in instants]).alias("m"))
    months = F.array(*[F.struct(F.lit(MONTHS[i]).alias("month"), F.col("m")[i].alias("s"),
                                F.col("m")[i + 1].alias("e")) for i in range(3)])
    rows = mrr.select(F.inline(months))
    s, e = F.col("s"), F.col("e")
    agg = rows.groupBy("month").agg(
        F.sum(s).alias("starting_mrr"),
        F.sum(F.when((s == 0) & (e > 0), e).otherwise(0)).alias("new_mrr"),
        F.sum(F.when((e > s) & (s > 0), e - s).otherwise(0)).alias("expansion_mrr"),
        F.sum(F.when((s > e) & (e > 0), s - e).otherwise(0)).alias("contraction_mrr"),
        F.sum(F.when((e == 0) & (s > 0), s).otherwise(0)).alias("churned_mrr"),
        F.sum(e).alias("ending_mrr"))
    calendar = spark.createDataFrame([(m,) for m in MONTHS[:3]], "month date")
    out = calendar.join(agg, "month", "left")
    return out.select("month", *[F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c)
                                 for c in ("starting_mrr", "new_mrr", "expansion_mrr", "contraction_mrr",
                                           "churned_mrr", "ending_mrr")])


def active_subscribers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Active subscriptions, customers and MRR at the end of each day of the window.

    Each active interval adds a mark on its first day and takes it back after its last one. Running sums of the marks give the
    counts, so nothing grows with the length of an interval. A customer counts while the sum of its own marks is above zero.
    """
    g = P.replay(spark, base, keep_unmatched=True).filter("has_row")
    applied = F.filter(F.col("z"), lambda x: x["o"]["outcome"] == "applied")
    initial = F.array(F.struct(F.lit(None).cast("timestamp").alias("start"), F.col("s_status").alias("status"),
                               F.col("s_amount_usd").alias("amount")))
    later = F.transform(applied, lambda x: F.struct(x["e"]["occurred_at"].alias("start"),
                                                    x["o"]["status_after"].alias("status"),
                                                    x["o"]["amount_after"].alias("amount")))
    states = g.select(F.col("snapshot.customer_id").alias("customer_id"), F.concat(initial, later).alias("states"))
    spans = states.select("customer_id", F.inline(F.transform("states", lambda s, i: F.struct(
        s["status"].alias("status"), s["amount"].alias("amount"), F.to_date(s["start"]).alias("first"),
        F.to_date(F.get(F.col("states"), i + 1)["start"]).alias("next")))))
    return daily_totals(spark, spans.where("status = 'active'"))


def daily_totals(spark: SparkSession, spans: DataFrame) -> DataFrame:
    """Subscriptions, customers and revenue on each day of the window from active spans `customer_id, amount, first, next`.

    A span lasts from the day `first` to the day before `next`; null leaves that end open. A null customer isn't counted.
    """
    after = WINDOW_END + timedelta(days=1)
    first = F.greatest(F.col("first"), F.lit(WINDOW_START))
    end = F.least(F.col("next"), F.lit(after))
    marks = spans.select("customer_id", "amount", first.alias("first"), end.alias("end")).where("first < end").select(
        "customer_id", F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n"), F.col("amount").alias("usd")),
                                        F.struct(F.col("end").alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).alias("usd")))))
    # At most one row per customer and day of the window from here on.
    held = marks.groupBy("customer_id", "day").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd")) \
        .withColumn("now", F.sum("n").over(Window.partitionBy("customer_id").orderBy("day")))
    joined = (F.col("now") > 0).cast("int") - (F.col("now") > F.col("n")).cast("int")
    changes = held.groupBy("day").agg(F.sum("n").alias("n"), F.sum("usd").alias("usd"),
                                      F.sum(F.when(F.col("customer_id").isNotNull(), joined)).alias("customers"))
    calendar = spark.createDataFrame([(WINDOW_START + timedelta(days=i),)
                                      for i in range((WINDOW_END - WINDOW_START).days + 1)], "day date")
    total = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("day")), F.lit(0))
    return calendar.join(changes, "day", "left").select(
        "day", total("n").alias("active_subscriptions"), total("customers").alias("active_customers"),
        total("usd").cast("decimal(20,2)").alias("mrr_usd"))


def active_customers_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct customers per day and type (HyperLogLog++ sketches merge map-side)."""
    ev = P.applied(spark, base)
    g = ev.groupBy(F.to_date("occurred_at").alias("day"), "event_type").agg(
        F.count("*").alias("events"), F.approx_count_distinct("customer_id", rsd).alias("_approx"))
    return g.select("day", "event_type", "events", F.least("_approx", "events").alias("customers_approx"))


def net_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    ledger = P.transaction_ledger_rows(spark, base).filter(F.col("amount_usd").isNotNull())
    a = F.col("amount_usd")
    g = ledger.groupBy(F.to_date("processed_at").alias("day")).agg(
        F.count_if(a > 0).alias("charges"), F.sum(F.when(a > 0, a).otherwise(0)).alias("gross_usd"),
        F.count_if(a < 0).alias("refunds"), F.sum(F.when(a < 0, a).otherwise(0)).alias("refunds_usd"))
    return g.select("day", "charges", F.col("gross_usd").cast("decimal(20,2)"), "refunds",
                    F.col("refunds_usd").cast("decimal(20,2)"),
                    (F.col("gross_usd") + F.col("refunds_usd")).cast("decimal(20,2)").alias("net_usd"))


def customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime charges, refunds and net per customer over the stored ledger and the new applied events."""
    spark = utc(spark)
    prior = read_table(spark, base, "transactions")
    rows = P.append_new(prior, P.transaction_ledger_rows(spark, base), "id")
    a = F.col("amount_usd")
    g = rows.groupBy("customer_id").agg(
        F.countDistinct("subscription_id").alias("subscriptions"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0)).alias("charges_usd"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0)).alias("refunds_usd"))
    customers = read_table(spark, base, "customers").select(F.col("id").alias("_cid"), "email")
    j = g.join(customers, g["customer_id"] == customers["_cid"], "left")
    return j.select("customer_id", "email", "subscriptions", F.col("charges_usd").cast("decimal(20,2)"),
                    F.col("refunds_usd").cast("decimal(20,2)"),
                    (F.col("charges_usd") + F.col("refunds_usd")).cast("decimal(20,2)").alias("net_usd"))


def refund_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Eligibility of each cancellation: the event's flag, or support-initiated within 30 days of start."""
    ev = valid_events_once(spark, base, ("cancellation",))
    snap = L.snapshot(P.replay(spark, base, keep_unmatched=True)).select(F.col("id").alias("_sid"), "started_at")
    j = ev.join(snap, ev["subscription_id"] == snap["_sid"], "left")
    support = (F.col("reason") == "cs_initiated") | F.coalesce(F.col("cancelled_by").startswith("cs_agent"),
                                                                 F.lit(False))
    within = F.col("started_at").isNotNull() & (F.col("occurred_at") <= F.col("started_at") + F.expr(
        "INTERVAL 30 DAYS"))
    flag = F.coalesce(F.col("refund_eligible"), F.lit(False))
    return j.select("event_id", "subscription_id", support.alias("support_initiated"), "started_at",
                    within.alias("within_30_days"), flag.alias("flag"), (flag | (support & within)).alias("eligible"))
