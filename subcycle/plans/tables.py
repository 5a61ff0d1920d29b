"""Queries over the operational tables: summary views, searches, constraint checks and loading."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import constants as C
from ..operators.ordering import global_rank
from ..session import output_dir, utc
from ..sources import schemas as S
from ..sources.tables import read_table, read_version, write_version

SUBSCRIPTION_COLUMNS = ["id", "customer_id", "plan", "status", "started_at", "expires_at", "cancelled_at",
                        "amount_usd", "auto_renew", "created_at", "updated_at"]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(utc(spark), base, name)


# ---------------------------------------------------------------- views and searches

def subscription_summary(spark: SparkSession, base: str) -> DataFrame:
    """Subscriptions with their customer and history size; history is aggregated before the joins."""
    subs, cust = _t(spark, base, "subscriptions"), _t(spark, base, "customers")
    hist = _t(spark, base, "lifecycle_events").groupBy(F.col("subscription_id").alias("_hid")).agg(
        F.count("*").alias("event_count"), F.max("created_at").alias("last_event_at"))
    j = subs.join(cust.select(F.col("id").alias("_cid"), "email", "name"), subs["customer_id"] == F.col("_cid"))
    j = j.join(hist, j["id"] == hist["_hid"], "left")
    return j.select("id", "email", "name", "plan", "status", "expires_at", "amount_usd",
                    F.coalesce("event_count", F.lit(0)).alias("event_count"), "last_event_at")


def subscription_detail(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Subscription and customer columns for the requested ids (trimmed, lower-cased, repeats once).

    With no ids given, every subscription is returned, so the view covers the whole table.
    """
    subs, cust = _t(spark, base, "subscriptions"), _t(spark, base, "customers")
    if ids is not None:
        wanted = spark.createDataFrame([(i,) for i in ids], "i string").select(
            F.lower(F.trim("i")).alias("_want")).distinct()
        subs = subs.join(wanted, subs["id"] == wanted["_want"], "left_semi")
    j = subs.join(cust.select(F.col("id").alias("_cid"), "email", "name", "country"),
                  subs["customer_id"] == F.col("_cid"))
    return j.select(*SUBSCRIPTION_COLUMNS, "email", "name", "country")


def subscription_history(spark: SparkSession, base: str) -> DataFrame:
    """Every history row numbered per subscription, newest first."""
    h = _t(spark, base, "lifecycle_events")
    h = h.select("subscription_id", "id", "event_type", "previous_status", "new_status", "performed_by", "notes", "created_at")
    ranked = global_rank(h, ["subscription_id"], [F.desc("created_at"), F.desc("id")], "rn")
    return ranked.select("subscription_id", "rn", *h.columns[1:])


def subscription_list(spark: SparkSession, base: str, status: str | None = "active", plan: str | None = None,
                      customer_id: str | None = None, page_size: int = 50, page: int = 1,
                      after: tuple[datetime, str] | None = None) -> DataFrame:
    """One page of the filtered list, newest first; top-k per task, so deep scans never sort everything.

    A page by number costs more the later it is. To read on at the same cost, pass the last row's `created_at` and `id` as
    `after`; `position` then counts from there.
    """
    s = _t(spark, base, "subscriptions")
    for col, val in (("status", status), ("plan", plan), ("customer_id", customer_id)):
        if val is not None:
            s = s.filter(F.col(col) == val)
    if after is not None:
        at, last = F.lit(after[0]).cast("timestamp"), F.lit(after[1])
        s = s.filter((F.col("created_at") < at) | ((F.col("created_at") == at) & (F.col("id") > last)))
    start = (page - 1) * page_size
    top = s.orderBy(F.desc("created_at"), F.asc("id")).limit(start + page_size)
    w = Window.orderBy(F.desc("created_at"), F.asc("id"))
    numbered = top.withColumn("position", F.row_number().over(w).cast("bigint"))
    return numbered.filter(F.col("position") > start).select(
        "position", "id", "customer_id", "plan", "status", "expires_at", "amount_usd", "created_at")


def expiring_soon(spark: SparkSession, base: str, as_of: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
                  days: int = 7) -> DataFrame:
    """Active subscriptions expiring between `as_of` and `as_of` + days, both ends included."""
    s = _t(spark, base, "subscriptions")
    start = F.lit(as_of).cast("timestamp")
    end = start + F.make_dt_interval(F.lit(days))
    keep = (F.col("status") == "active") & (F.col("expires_at") >= start) & (F.col("expires_at") <= end)
    return s.filter(keep).select("id", "customer_id", "plan", "expires_at", "auto_renew", "amount_usd") \
        .orderBy("expires_at", "id")


def audit_search(spark: SparkSession, base: str, agent_id: int | None = 1042, subscription_id: str | None = None,
                 start: datetime | None = None, end: datetime | None = None, limit: int = 100) -> DataFrame:
    """History rows by agent, subscription and [start, end), newest first, at most `limit`."""
    h = _t(spark, base, "lifecycle_events")
    if agent_id is not None:
        h = h.filter(F.col("performed_by") == F.lit(f"cs_agent:{agent_id}"))
    if subscription_id is not None:
        h = h.filter(F.col("subscription_id") == subscription_id.lower())
    if start is not None:
        h = h.filter(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        h = h.filter(F.col("created_at") < F.lit(end).cast("timestamp"))
    top = h.orderBy(F.desc("created_at"), F.desc("id")).limit(limit)
    w = Window.orderBy(F.desc("created_at"), F.desc("id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rn"), "id", "subscription_id", "event_type",
                      "previous_status", "new_status", "performed_by", "created_at")


def revenue_by_plan(spark: SparkSession, base: str) -> DataFrame:
    s = _t(spark, base, "subscriptions").filter(F.col("status") == "active")
    return s.groupBy("plan").agg(F.count("*").alias("active_subscriptions"),
                                 F.sum("amount_usd").cast("decimal(20,2)").alias("mrr_usd"))


def dlq_summary(spark: SparkSession, base: str) -> DataFrame:
    d = _t(spark, base, "dlq_events")
    return d.groupBy("source_topic").agg(F.count_if(F.col("resolved") == F.lit(False)).alias("unresolved"),
                                         F.count_if(F.col("resolved")).alias("resolved"),
                                         F.count("*").alias("total"))


# ---------------------------------------------------------------- constraint checks

NOT_NULL = {
    "customers": ("email", "created_at", "updated_at"),
    "subscriptions": ("customer_id", "plan", "status", "started_at", "expires_at", "amount_usd", "auto_renew",
                      "created_at", "updated_at"),
    "transactions": ("subscription_id", "customer_id", "event_type", "status", "processed_at"),
    "lifecycle_events": ("subscription_id", "customer_id", "event_type", "created_at"),
    "dlq_events": ("source_topic", "event_payload", "created_at"),
}
ENUMS = {
    "subscriptions": {"status": C.STATUSES},
    "lifecycle_events": {"previous_status": C.STATUSES, "new_status": C.STATUSES, "event_type": C.EVENT_TYPES},
    "transactions": {"event_type": C.EVENT_TYPES, "status": C.TRANSACTION_STATUSES},
}
LENGTHS = {
    "customers": {"email": 255, "name": 255, "country": 10},
    "subscriptions": {"plan": 50},
    "transactions": {"idempotency_key": 255, "kafka_topic": 255},
    "lifecycle_events": {"performed_by": 100},
    "dlq_events": {"source_topic": 255},
}
AMOUNT_TABLES = ("subscriptions", "transactions")


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per (row id, column, rule) whose predicate holds, from one pass over the table.

    Rows sharing an id report a violation once; only the violations are shuffled to drop the repeats.
    """
    arr = F.array_compact(F.array(*[F.when(F.coalesce(pred, F.lit(False)),
                                           F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                                    for col, rule, pred in checks]))
    out = df.select(F.col("id").cast("string").alias("row_id"), F.explode(arr).alias("v"))
    return (out.select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.rule")
            .dropDuplicates())


def check_columns(spark: SparkSession, base: str) -> DataFrame:
    """NOT NULL, enum (exact case), length and numeric-range violations of the five tables."""
    parts = []
    for table in S.OPERATIONAL:
        checks = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
        checks += [(c, "enum", ~F.col(c).isin(*dom)) for c, dom in ENUMS.get(table, {}).items()]
        checks += [(c, "length", F.length(c) > n) for c, n in LENGTHS.get(table, {}).items()]
        if table in AMOUNT_TABLES:
            checks.append(("amount_usd", "numeric", F.abs(F.col("amount_usd")) >= F.lit(100000000)))
        parts.append(_violations(_t(spark, base, table), table, checks))
    return _union(parts)


UNIQUE = {"customers": ("id", "email"), "subscriptions": ("id",), "transactions": ("id", "idempotency_key"),
          "lifecycle_events": ("id",), "dlq_events": ("id",)}


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Non-NULL values occurring more than once in a key or unique column (exact comparison)."""
    parts = []
    for table, cols in UNIQUE.items():
        df = _t(spark, base, table)
        for c in cols:
            g = (df.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
                 .agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1))
            parts.append(g.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "value",
                                  "occurrences"))
    return _union(parts)




def check_business_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking the designed business rules; a rule whose inputs are NULL passes."""
    cust = _t(spark, base, "customers")
    subs = _t(spark, base, "subscriptions")
    tx = _t(spark, base, "transactions")
    lineage = [F.col("kafka_offset").isNull(), F.col("kafka_partition").isNull(), F.col("kafka_topic").isNull()]
    nulls = sum(F.when(x, 1).otherwise(0) for x in lineage)
    domain_dot = F.regexp_extract(F.col("email"), r"@([^@\s]*)\z", 1)
    rules = {
        "customers": [("email_format", ~F.col("email").rlike(r"\A[^@\s]+@[^@\s]+\z") | ~domain_dot.contains(".")),
                      ("country_code", ~F.col("country").rlike(r"\A[A-Z]{2}\z"))],
        "subscriptions": [("amount_positive", F.col("amount_usd") <= 0),
                          ("expiry_after_start", F.col("expires_at") <= F.col("started_at")),
                          ("known_plan", ~F.col("plan").isin(*C.PLANS)),
                          ("cancelled_at_status", (F.col("status") == "cancelled") != F.col("cancelled_at").isNotNull())],
        "transactions": [("refund_negative", (F.col("event_type") == "refund") & (F.col("amount_usd") >= 0)),
                         ("kafka_lineage", (nulls > 0) & (nulls < 3))],
    }
    parts = []
    for table, df in (("customers", cust), ("subscriptions", subs), ("transactions", tx)):
        arr = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(r)) for r, p in rules[table]]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(arr).alias("rule"),
                               F.col("id").cast("string").alias("row_id")))
    return _union(parts)


FOREIGN_KEYS = (("subscriptions", "customer_id", "customers"), ("transactions", "subscription_id", "subscriptions"),
                ("transactions", "customer_id", "customers"), ("lifecycle_events", "subscription_id", "subscriptions"),
                ("lifecycle_events", "customer_id", "customers"))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent id (anti-join; the parent side is a distinct key set)."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        c = _t(spark, base, child).filter(F.col(col).isNotNull())
        p = _t(spark, base, parent).select(F.col("id").alias("_pid"))
        orphans = c.join(p, c[col] == p["_pid"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                    F.col("id").cast("string").alias("row_id"), F.col(col).alias("value")))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_audit(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """All four checks in one report, written as a table and read back."""
    cols = check_columns(spark, base).select(F.lit("columns").alias("check"), "table_name", "rule", "row_id")
    uniq = check_unique(spark, base).select(F.lit("unique").alias("check"), "table_name",
                                            F.col("column_name").alias("rule"), F.col("value").alias("row_id"))
    biz = check_business_rules(spark, base).select(F.lit("business").alias("check"), "table_name", "rule", "row_id")
    fks = check_foreign_keys(spark, base).select(F.lit("foreign_key").alias("check"), "table_name",
                                                 F.col("column_name").alias("rule"), "row_id")
    report = _union([cols, uniq, biz, fks]).distinct()
    root = output_dir(spark, "table_audit", out_dir)
    write_version(report, root, "table_audit", "current")
    return read_version(spark, root, "table_audit", "check string, table_name string, rule string, row_id string")


# ---------------------------------------------------------------- loading

def conform(df: DataFrame, table: str, as_of: datetime) -> DataFrame:
    """Rows in a table's declared schema; defaults fill only columns missing from the input."""
    schema = S.TABLES[table]
    stamp = F.lit(as_of).cast("timestamp")
    cols = []
    for part in schema.split(", "):
        name, typ = part.split(" ", 1)
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            default = S.DEFAULTS.get(table, {}).get(name)
            val = stamp if default == "as_of" else F.lit(default)
            cols.append(val.cast(typ).alias(name))
    return df.select(*cols)


def table_load(spark: SparkSession, base: str, out_dir: str | None = None,
               as_of: datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Write each operational table with its declared schema, read it back and compare as multisets."""
    spark = utc(spark)
    root = output_dir(spark, "table_load", out_dir)
    rows = []
    for table in S.OPERATIONAL:
        src = conform(_t(spark, base, table), table, as_of)
        write_version(src, root, table, "loaded")
        back = read_version(spark, root, table, S.TABLES[table], "loaded")
        rows.append(_compare(table, src, back))
    return _union(rows)


def _compare(table: str, src: DataFrame, back: DataFrame) -> DataFrame:
    """Row counts and multiset equality: counts per distinct row hash must match on both sides."""
    h = F.xxhash64(*[F.col(c) for c in src.columns])
    a = src.groupBy(h.alias("_h")).agg(F.count("*").alias("_a"))
    b = back.groupBy(F.xxhash64(*[F.col(c) for c in back.columns]).alias("_h")).agg(F.count("*").alias("_b"))
    diff = a.join(b, "_h", "full_outer").agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("rows_in"), F.coalesce(F.sum("_b"), F.lit(0)).alias("rows_read"),
        F.count_if(F.coalesce(F.col("_a"), F.lit(0)) != F.coalesce(F.col("_b"), F.lit(0))).alias("_bad"))
    return diff.select(F.lit(table).alias("table_name"), F.col("rows_in").cast("bigint"),
                       F.col("rows_read").cast("bigint"), (F.col("_bad") == 0).alias("same_content"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

SUBSCRIPTION_SUMMARY_SQL = """
SELECT s.id, c.email, c.name, s.plan, s.status, s.expires_at, s.amount_usd,
       COALESCE(h.event_count, 0) AS event_count, h.last_event_at
FROM subscriptions s
JOIN customers c ON s.customer_id = c.id
LEFT JOIN (SELECT subscription_id, COUNT(*) AS event_count, MAX(created_at) AS last_event_at
           FROM lifecycle_events GROUP BY subscription_id) h ON h.subscription_id = s.id
"""

SUBSCRIPTION_DETAIL_SQL = """
SELECT s.*, c.email, c.name, c.country
FROM subscriptions s JOIN customers c ON s.customer_id = c.id
"""

SUBSCRIPTION_HISTORY_SQL = """
SELECT subscription_id,
       ROW_NUMBER() OVER (PARTITION BY subscription_id ORDER BY created_at DESC, id DESC) AS rn,
       id, event_type, previous_status, new_status, performed_by, notes, created_at
FROM lifecycle_events
"""

SUBSCRIPTION_LIST_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, id ASC) AS position,
         id, customer_id, plan, status, expires_at, amount_usd, created_at
  FROM subscriptions WHERE status = 'active')
WHERE position BETWEEN 1 AND 50
"""

EXPIRING_SOON_SQL = """
SELECT id, customer_id, plan, expires_at, auto_renew, amount_usd
FROM subscriptions
WHERE status = 'active'
  AND expires_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND expires_at <= TIMESTAMPTZ '2025-01-08 00:00:00+00'
"""

AUDIT_SEARCH_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS rn,
         id, subscription_id, event_type, previous_status, new_status, performed_by, created_at
  FROM lifecycle_events WHERE performed_by = 'cs_agent:1042')
WHERE rn <= 100
"""

REVENUE_BY_PLAN_SQL = """
SELECT plan, COUNT(*) AS active_subscriptions, SUM(amount_usd) AS mrr_usd
FROM subscriptions WHERE status = 'active' GROUP BY plan
"""

DLQ_SUMMARY_SQL = """
SELECT source_topic,
       COUNT(*) FILTER (WHERE resolved = false) AS unresolved,
       COUNT(*) FILTER (WHERE resolved = true) AS resolved,
       COUNT(*) AS total
FROM dlq_events GROUP BY source_topic
"""

CHECK_UNIQUE_SQL = """
SELECT 'customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, COUNT(*) AS occurrences
  FROM customers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'email', email, COUNT(*)
  FROM customers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'subscriptions', 'id', id, COUNT(*)
  FROM subscriptions WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'transactions', 'id', id, COUNT(*)
  FROM transactions WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'transactions', 'idempotency_key', idempotency_key, COUNT(*)
  FROM transactions WHERE idempotency_key IS NOT NULL GROUP BY idempotency_key HAVING COUNT(*) > 1
UNION ALL SELECT 'lifecycle_events', 'id', CAST(id AS VARCHAR), COUNT(*)
  FROM lifecycle_events WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'dlq_events', 'id', CAST(id AS VARCHAR), COUNT(*)
  FROM dlq_events WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, s.id AS row_id, s.customer_id AS value
  FROM subscriptions s WHERE s.customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = s.customer_id)
UNION ALL SELECT 'transactions', 'subscription_id', t.id, t.subscription_id
  FROM transactions t WHERE t.subscription_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.id = t.subscription_id)
UNION ALL SELECT 'transactions', 'customer_id', t.id, t.customer_id
  FROM transactions t WHERE t.customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = t.customer_id)
UNION ALL SELECT 'lifecycle_events', 'subscription_id', CAST(l.id AS VARCHAR), l.subscription_id
  FROM lifecycle_events l WHERE l.subscription_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.id = l.subscription_id)
UNION ALL SELECT 'lifecycle_events', 'customer_id', CAST(l.id AS VARCHAR), l.customer_id
  FROM lifecycle_events l WHERE l.customer_id IS NOT NULL
   AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = l.customer_id)
"""

CHECK_BUSINESS_RULES_SQL = """
SELECT 'customers' AS table_name, 'email_format' AS rule, id AS row_id FROM customers
  WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*')
UNION ALL SELECT 'customers', 'country_code', id FROM customers
  WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}')
UNION ALL SELECT 'subscriptions', 'amount_positive', id FROM subscriptions WHERE amount_usd <= 0
UNION ALL SELECT 'subscriptions', 'expiry_after_start', id FROM subscriptions WHERE expires_at <= started_at
UNION ALL SELECT 'subscriptions', 'known_plan', id FROM subscriptions
  WHERE plan NOT IN ('basic', 'premium', 'enterprise')
UNION ALL SELECT 'subscriptions', 'cancelled_at_status', id FROM subscriptions
  WHERE (status = 'cancelled') <> (cancelled_at IS NOT NULL)
UNION ALL SELECT 'transactions', 'refund_negative', id FROM transactions
  WHERE event_type = 'refund' AND amount_usd >= 0
UNION ALL SELECT 'transactions', 'kafka_lineage', id FROM transactions
  WHERE (CAST(kafka_offset IS NULL AS INT) + CAST(kafka_partition IS NULL AS INT)
         + CAST(kafka_topic IS NULL AS INT)) BETWEEN 1 AND 2
"""


# Column checks stated directly: every NOT NULL, enum, length and amount-range violation, one row per key.
CHECK_COLUMNS_SQL = """
WITH v(table_name, row_id, column_name, rule) AS (
  SELECT 'customers', CAST(id AS VARCHAR), 'email', 'not_null' FROM customers WHERE email IS NULL
  UNION SELECT 'customers', CAST(id AS VARCHAR), 'created_at', 'not_null' FROM customers WHERE created_at IS NULL
  UNION SELECT 'customers', CAST(id AS VARCHAR), 'updated_at', 'not_null' FROM customers WHERE updated_at IS NULL
  UNION SELECT 'customers', CAST(id AS VARCHAR), 'email', 'length' FROM customers WHERE length(email) > 255
  UNION SELECT 'customers', CAST(id AS VARCHAR), 'name', 'length' FROM customers WHERE length(name) > 255
  UNION SELECT 'customers', CAST(id AS VARCHAR), 'country', 'length' FROM customers WHERE length(country) > 10
  UNION SELECT 'subscriptions', CAST(id AS VARCHAR), c, 'not_null' FROM subscriptions,
    (VALUES ('customer_id'), ('plan'), ('status'), ('started_at'), ('expires_at'), ('amount_usd'),
            ('auto_renew'), ('created_at'), ('updated_at')) AS n(c)
    WHERE (c = 'customer_id' AND customer_id IS NULL) OR (c = 'plan' AND plan IS NULL)
       OR (c = 'status' AND status IS NULL) OR (c = 'started_at' AND started_at IS NULL)
       OR (c = 'expires_at' AND expires_at IS NULL) OR (c = 'amount_usd' AND amount_usd IS NULL)
       OR (c = 'auto_renew' AND auto_renew IS NULL) OR (c = 'created_at' AND created_at IS NULL)
       OR (c = 'updated_at' AND updated_at IS NULL)
  UNION SELECT 'subscriptions', CAST(id AS VARCHAR), 'status', 'enum' FROM subscriptions
    WHERE status NOT IN ('active', 'expired', 'cancelled', 'pending_renewal', 'suspended')
  UNION SELECT 'subscriptions', CAST(id AS VARCHAR), 'plan', 'length' FROM subscriptions WHERE length(plan) > 50
  UNION SELECT 'subscriptions', CAST(id AS VARCHAR), 'amount_usd', 'numeric' FROM subscriptions
    WHERE abs(amount_usd) >= 100000000
  UNION SELECT 'transactions', CAST(id AS VARCHAR), c, 'not_null' FROM transactions,
    (VALUES ('subscription_id'), ('customer_id'), ('event_type'), ('status'), ('processed_at')) AS n(c)
    WHERE (c = 'subscription_id' AND subscription_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
       OR (c = 'event_type' AND event_type IS NULL) OR (c = 'status' AND status IS NULL)
       OR (c = 'processed_at' AND processed_at IS NULL)
  UNION SELECT 'transactions', CAST(id AS VARCHAR), 'event_type', 'enum' FROM transactions
    WHERE event_type NOT IN ('new_subscription', 'renewal', 'cancellation', 'refund', 'expiry', 'extension')
  UNION SELECT 'transactions', CAST(id AS VARCHAR), 'status', 'enum' FROM transactions
    WHERE status NOT IN ('success', 'failed', 'refunded', 'pending')
  UNION SELECT 'transactions', CAST(id AS VARCHAR), 'idempotency_key', 'length' FROM transactions
    WHERE length(idempotency_key) > 255
  UNION SELECT 'transactions', CAST(id AS VARCHAR), 'kafka_topic', 'length' FROM transactions
    WHERE length(kafka_topic) > 255
  UNION SELECT 'transactions', CAST(id AS VARCHAR), 'amount_usd', 'numeric' FROM transactions
    WHERE abs(amount_usd) >= 100000000
  UNION SELECT 'lifecycle_events', CAST(id AS VARCHAR), c, 'not_null' FROM lifecycle_events,
    (VALUES ('subscription_id'), ('customer_id'), ('event_type'), ('created_at')) AS n(c)
    WHERE (c = 'subscription_id' AND subscription_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
       OR (c = 'event_type' AND event_type IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION SELECT 'lifecycle_events', CAST(id AS VARCHAR), 'previous_status', 'enum' FROM lifecycle_events
    WHERE previous_status NOT IN ('active', 'expired', 'cancelled', 'pending_renewal', 'suspended')
  UNION SELECT 'lifecycle_events', CAST(id AS VARCHAR), 'new_status', 'enum' FROM lifecycle_events
    WHERE new_status NOT IN ('active', 'expired', 'cancelled', 'pending_renewal', 'suspended')
  UNION SELECT 'lifecycle_events', CAST(id AS VARCHAR), 'event_type', 'enum' FROM lifecycle_events
    WHERE event_type NOT IN ('new_subscription', 'renewal', 'cancellation', 'refund', 'expiry', 'extension')
  UNION SELECT 'lifecycle_events', CAST(id AS VARCHAR), 'performed_by', 'length' FROM lifecycle_events
    WHERE length(performed_by) > 100
  UNION SELECT 'dlq_events', CAST(id AS VARCHAR), c, 'not_null' FROM dlq_events,
    (VALUES ('source_topic'), ('event_payload'), ('created_at')) AS n(c)
    WHERE (c = 'source_topic' AND source_topic IS NULL) OR (c = 'event_payload' AND event_payload IS NULL)
       OR (c = 'created_at' AND created_at IS NULL)
  UNION SELECT 'dlq_events', CAST(id AS VARCHAR), 'source_topic', 'length' FROM dlq_events
    WHERE length(source_topic) > 255
)
SELECT table_name, row_id, column_name, rule FROM v
"""
