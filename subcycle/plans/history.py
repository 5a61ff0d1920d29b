"""Subscriptions over time: their versions for as-of reports, churn by signup month, and merged customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators import lifecycle as L
from ..session import output_dir, stored
from ..sources.tables import read_table, write_version
from . import lifecycle as P

VERSIONED = ("customer_id", "plan", "status", "expires_at", "cancelled_at", "amount_usd", "auto_renew")
VERSIONS = ("subscription_id string, version bigint, customer_id string, plan string, status string, "
            "expires_at timestamp, cancelled_at timestamp, amount_usd decimal(10,2), auto_renew boolean, "
            "valid_from timestamp, valid_to timestamp, is_current boolean")


def subscription_versions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every state that each subscription has had, with the time span in which it held; also written as a table.

    An event sets some columns and leaves the others as they were. Consecutive equal states are one version.
    """
    kind = F.col("event_type")

    def set_by(types: tuple[str, ...], value: Column) -> Column:
        """The new value in a struct, since it may be null; null where the event leaves the column alone."""
        return F.when(kind.isin(*types), F.struct(value.alias("v")))

    new, paid = ("new_subscription",), ("new_subscription", "renewal")
    changes = P.applied(spark, base).select(
        "subscription_id", "seq", F.col("occurred_at").alias("at"),
        set_by(new, F.col("customer_id")).alias("customer_id"), set_by(paid, F.col("plan")).alias("plan"),
        F.struct(F.col("status_after").alias("v")).alias("status"),
        set_by((*paid, "extension"), F.when(kind == "new_subscription", F.col("expires_at")).otherwise(F.col("new_expiry")))
        .alias("expires_at"),
        set_by((*new, "cancellation", "extension"), F.when(kind == "cancellation", F.col("occurred_at"))).alias("cancelled_at"),
        set_by(paid, F.col("amount_usd")).alias("amount_usd"), set_by(new, F.col("auto_renew")).alias("auto_renew"))
    first = read_table(spark, base, "subscriptions").select(
        F.col("id").alias("subscription_id"), F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("at"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in VERSIONED])
    order = Window.partitionBy("subscription_id").orderBy("seq")
    states = first.unionByName(changes).select("subscription_id", "seq", "at", F.struct(
        *[F.last(c, ignorenulls=True).over(order)["v"].alias(c) for c in VERSIONED]).alias("state"))
    begun = states.withColumn("_before", F.lag(F.struct("state")).over(order)) \
        .where(F.col("_before").isNull() | ~F.col("state").eqNullSafe(F.col("_before.state")))
    following = F.lead(F.struct("at")).over(order)
    versions = begun.select("subscription_id", F.row_number().over(order).cast("bigint").alias("version"), "state.*",
                            F.col("at").alias("valid_from"), following["at"].alias("valid_to"),
                            following.isNull().alias("is_current"))
    path = write_version(versions, output_dir(spark, "subscription_versions", out_dir), "subscription_versions", "current")
    return spark.read.schema(VERSIONS).parquet(path)


def subscription_churn_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many subscriptions of each signup month and plan ended as cancelled or expired."""
    snapshot = L.snapshot(P.replay(spark, base, keep_unmatched=True))
    return snapshot.groupBy(F.trunc(F.to_date("started_at"), "month").alias("signup_month"), "plan").agg(
        F.count("*").alias("subscriptions"), F.count_if(F.col("status") == "cancelled").alias("cancellations"),
        F.count_if(F.col("status") == "expired").alias("expiries"))


def merged_accounts(customers: DataFrame) -> DataFrame:
    """`customer_id, kept_id, mailbox` of customers whose mailbox an older account has (on a tie, that with the smaller id)."""
    boxes = customers.select("id", "created_at", F.lower(F.trim("email")).alias("mailbox")).where(F.col("mailbox").contains("@"))
    kept = boxes.groupBy("mailbox").agg(F.min(F.struct("created_at", "id"))["id"].alias("kept_id"), F.count("*").alias("_n")) \
        .where("_n > 1")
    return boxes.join(kept, "mailbox").where("id != kept_id").select(F.col("id").alias("customer_id"), "kept_id", "mailbox")


def customer_merge(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts that share a mailbox: one row per account merged away, with how many rows moved.

    Writes customers without those accounts, and subscriptions, transactions and history under the ids kept.
    """
    root = output_dir(spark, "customer_merge", out_dir)
    customers = read_table(spark, base, "customers")
    merged = report = stored(merged_accounts(customers), "merged-accounts")
    write_version(customers.join(merged, customers["id"] == merged["customer_id"], "left_anti"), root, "customers", "merged")
    moves = merged.select(F.col("customer_id").alias("_from"), "kept_id")
    for name in ("subscriptions", "transactions", "lifecycle_events"):
        table = read_table(spark, base, name)
        counts = table.groupBy("customer_id").agg(F.count("*").alias(name))
        report = report.join(counts, "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
        moved = table.join(moves, table["customer_id"] == moves["_from"], "left") \
            .withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
        write_version(moved.select(*table.columns), root, name, "merged")
    return report
