"""Queries over the event-topic messages: decoding, validation, routing, keys and topic reports.

Each function takes a session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import constants as C
from ..functions import jsonv as J
from ..functions import keys as K
from ..functions import model as M
from ..operators import events as E
from ..operators.ordering import exact_percentiles, global_rank, keep_where
from ..session import utc
from ..sources.tables import read_table
from ..sources.topics import spread, topic_source

POS = list(E.POSITION)


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return topic_source(utc(spark), base)


# ---------------------------------------------------------------- validation

def validate_events(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct event-topic position with its validity and the sorted fields at fault."""
    return E.distinct_positions(E.validate(_messages(spark, base)))


def validate_envelope(spark: SparkSession, base: str) -> DataFrame:
    return E.envelope_validation(_messages(spark, base))


def validate_type(spark: SparkSession, base: str, event_type: str) -> DataFrame:
    """Validation of the messages of one event type (envelope, closed schema and the type's rules)."""
    v = E.validate(_messages(spark, base)).withColumn("_keep", F.coalesce(F.col("event_type") == event_type,
                                                                          F.lit(False)))
    v = v.withColumn("_keep", F.col("_keep") & ~F.array_contains("error_fields", "value"))
    return E.keep_after_dedup(v, "_keep").select(*POS, "event_id", "valid", "error_fields")


def validate_new_subscription(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "new_subscription")


def validate_renewal(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "renewal")


def validate_cancellation(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "cancellation")


def validate_refund(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "refund")


def validate_expiry(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "expiry")


def validate_extension(spark: SparkSession, base: str) -> DataFrame:
    return validate_type(spark, base, "extension")


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    return E.schema_drift(_messages(spark, base))


def validate_money(spark: SparkSession, base: str) -> DataFrame:
    return E.money_fields(_messages(spark, base))


def timestamp_normalize(spark: SparkSession, base: str) -> DataFrame:
    return E.timestamp_fields(_messages(spark, base))


# ---------------------------------------------------------------- decoding and routing

def topic_source_query(spark: SparkSession, base: str) -> DataFrame:
    """The six event topics as read, every row kept."""
    return _messages(spark, base)


def envelope_peek(spark: SparkSession, base: str) -> DataFrame:
    return E.envelope_peek(_messages(spark, base))


def event_decode(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    d = E.decode(_messages(spark, base), as_of)
    return E.distinct_positions(d.select(*POS, "decoded", *[c for c, _ in M.wide_columns()]))


def event_defaults(spark: SparkSession, base: str) -> DataFrame:
    return E.defaults_report(_messages(spark, base))


def union_topics(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """All decodable rows of the six feeds in one wide table, repeats kept."""
    cols = ["event_id", "event_type", "occurred_at", "subscription_id", "customer_id", "idempotency_key",
            "plan", "amount_usd", "reason", "refund_amount", "new_expiry"]
    d = E.decode(_messages(spark, base), as_of).select(*POS, *cols, "decoded")
    return keep_where(d, "decoded")


def topic_route(spark: SparkSession, base: str) -> DataFrame:
    return E.topic_route(_messages(spark, base))


def idempotency_key(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """Recomputed key (sha256 of sub|type|UTC day) against the supplied one, for valid positions."""
    d = E.decode_validated(_messages(spark, base), as_of)
    computed = K.idempotency_key(F.col("subscription_id"), F.col("event_type"), F.col("occurred_at"))
    out = d.select(*POS, "event_id", computed.alias("computed_key"),
                   F.col("_s_idempotency_key").alias("supplied_key"), "valid")
    out = out.withColumn("matches", F.coalesce(F.col("computed_key") == F.col("supplied_key"), F.lit(False)))
    return E.keep_after_dedup(out, "valid")


def key_partition(spark: SparkSession, base: str, n: int = C.DEFAULT_PARTITIONS) -> DataFrame:
    """Partition by key hash, and each message's rank inside its (topic, assigned partition)."""
    m = _messages(spark, base)
    df = m.withColumn("_text", J.utf8_text(F.col("value")))
    v, _ = J.parse_object(F.col("_text"))
    sub = J.Value(J.get(v, "subscription_id")).s
    msg_key = F.when(F.col("key").isNotNull(), F.col("key").cast("string")).otherwise(F.lower(sub))
    df = E.distinct_positions(df.select(*POS, "timestamp", msg_key.alias("msg_key")))
    df = df.withColumn("assigned", K.key_partition(F.col("msg_key"), n))
    ranked = global_rank(df, ["topic", "assigned"], ["timestamp", "offset", "partition"], "rank")
    return ranked.select(*POS, "msg_key", "assigned", "rank")


# ---------------------------------------------------------------- keys and deduplication

def _valid(spark: SparkSession, base: str, as_of: datetime | None = None, extra: tuple[str, ...] = ()
           ) -> DataFrame:
    """Distinct valid positions as wide rows, plus the payload's own idempotency key."""
    d = E.decode_validated(_messages(spark, base), as_of)
    d = d.withColumn("supplied_key", F.col("_s_idempotency_key"))
    return E.keep_after_dedup(E.wide(d, "valid", "supplied_key", *extra), "valid")


def first_per_event(df: DataFrame, *apart: str) -> DataFrame:
    """One row per event_id (and value of the columns `apart`), the first by (topic, partition, offset)."""
    keys = ["event_id", *apart]
    others = [c for c in df.columns if c not in POS and c not in keys]
    packed = F.min(F.struct(*[F.col(c) for c in POS], *[F.col(c) for c in others])).alias("_r")
    return df.groupBy(*keys).agg(packed).select(*keys, "_r.*")


def valid_events_once(spark: SparkSession, base: str, types: tuple[str, ...] | None = None,
                      as_of: datetime | None = None) -> DataFrame:
    """Valid events of the given types, one per distinct event_id."""
    v = _valid(spark, base, as_of)
    if types:
        v = v.filter(F.col("event_type").isin(*types))
    return first_per_event(v)


def dedup_first(spark: SparkSession, base: str, as_of: datetime | None = None) -> DataFrame:
    """First valid event per supplied idempotency key, and how many positions carry the key."""
    v = _valid(spark, base, as_of).filter(F.col("supplied_key").isNotNull())
    first = F.min(F.struct("occurred_at", "event_id", "topic", "partition", "offset", "subscription_id",
                           "event_type")).alias("_f")
    g = v.groupBy(F.col("supplied_key").alias("idempotency_key")).agg(first, F.count("*").alias("copies"))
    return g.select("idempotency_key", "_f.event_id", "_f.subscription_id", "_f.event_type", "_f.occurred_at",
                    "_f.topic", "_f.partition", "_f.offset", "copies")


def dedup_against_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Valid positions whose supplied key is already in the ledger (a restarted run's written work)."""
    v = _valid(spark, base).select(*POS, "event_id", F.col("supplied_key").alias("idempotency_key"))
    keys = (read_table(spark, base, "transactions").select(F.col("idempotency_key").alias("_k"))
            .filter(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True)))
    j = v.join(keys, v["idempotency_key"] == keys["_k"], "left")
    return j.select(*POS, "event_id", "idempotency_key", F.coalesce("_hit", F.lit(False)).alias("in_ledger"))


# ---------------------------------------------------------------- enrichment and reconciliation

def list_price_enrich(spark: SparkSession, base: str) -> DataFrame:
    """List price, tier and charged-minus-list for events that carry a plan."""
    ev = valid_events_once(spark, base, ("new_subscription", "renewal", "expiry"))
    price = F.create_map(*[x for p in C.PLANS for x in (F.lit(p), F.lit(C.PLAN_PRICES[p]))])
    list_price = F.try_element_at(price, F.col("plan")).cast("decimal(10,2)")
    tier = (F.array_position(F.array(*[F.lit(p) for p in C.PLANS]), F.col("plan")) - 1).cast("int")
    return ev.select("event_id", "event_type", "plan", tier.alias("tier"), list_price.alias("list_price"),
                     "amount_usd", (F.col("amount_usd") - list_price).cast("decimal(11,2)").alias("over_list"))


def refund_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Refund totals per charged transaction, with the charge found in the ledger or on the topics."""
    ev = _valid(spark, base).filter(F.col("event_type").isin("refund", "new_subscription", "renewal"))
    # A refund and a charge may carry the same id; neither hides the other.
    ev = first_per_event(ev.withColumn("is_refund", F.col("event_type") == "refund"), "is_refund")
    refunds = (ev.filter(F.col("event_type") == "refund").groupBy("transaction_id")
               .agg(F.count("*").alias("refunds"), F.sum("refund_amount").cast("decimal(20,2)")
                    .alias("refunded_total")))
    ledger = read_table(spark, base, "transactions").select(F.col("id").alias("_lid"),
                                                            F.col("amount_usd").alias("_lamt"))
    charges = ev.filter(F.col("event_type").isin("new_subscription", "renewal")) \
        .select(F.col("event_id").alias("_eid"), F.col("amount_usd").alias("_eamt"))
    j = (refunds.join(ledger, refunds["transaction_id"] == ledger["_lid"], "left")
         .join(charges, refunds["transaction_id"] == charges["_eid"], "left"))
    found = F.col("_lid").isNotNull() | F.col("_eid").isNotNull()
    amount = F.when(F.col("_lid").isNotNull(), F.col("_lamt")).otherwise(F.col("_eamt"))
    return j.select("transaction_id", "refunds", "refunded_total", found.alias("charge_found"),
                    amount.cast("decimal(10,2)").alias("charge_amount"),
                    F.coalesce(found & (F.col("refunded_total") > amount), F.lit(False)).alias("over_refunded"))


def refunds_by_agent(spark: SparkSession, base: str, agent_id: int = 1042,
                     as_of: datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Refunds one support agent initiated in the 30 days up to `as_of`."""
    ev = valid_events_once(spark, base, ("refund",))
    end = F.lit(as_of).cast("timestamp")
    keep = ((F.col("initiated_by") == F.lit(f"cs_agent:{agent_id}")) & (F.col("occurred_at") <= end)
            & (F.col("occurred_at") > end - F.expr("INTERVAL 30 DAYS")))
    return ev.filter(keep).select("event_id", "subscription_id", "transaction_id", "refund_amount", "reason",
                                  "occurred_at")


def charge_event_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Groups of (subscription, type, UTC day) where successful charges and topic events disagree."""
    charges = read_table(spark, base, "charges").filter(F.col("outcome") == "succeeded")
    kind = (F.when(F.col("kind") == "purchase", F.lit("new_subscription"))
            .when(F.col("kind") == "renewal", F.lit("renewal")))
    charges = (charges.select("charge_id", F.lower("subscription_id").alias("subscription_id"),
                              kind.alias("event_type"), F.to_date("charged_at").alias("day"))
               .filter(F.col("event_type").isNotNull()).dropDuplicates(["charge_id"]))
    c = charges.groupBy("subscription_id", "event_type", "day").agg(F.count("*").alias("charges"))
    ev = valid_events_once(spark, base, ("new_subscription", "renewal"))
    e = (ev.select("subscription_id", "event_type", F.to_date("occurred_at").alias("day"))
         .groupBy("subscription_id", "event_type", "day").agg(F.count("*").alias("events")))
    j = c.join(e, ["subscription_id", "event_type", "day"], "full_outer")
    j = j.select("subscription_id", "event_type", "day", F.coalesce("charges", F.lit(0)).alias("charges"),
                 F.coalesce("events", F.lit(0)).alias("events"))
    return j.filter(F.col("charges") != F.col("events"))


# ---------------------------------------------------------------- topic reports

def _light_parse(messages: DataFrame) -> DataFrame:
    df = messages.withColumn("_text", J.utf8_text(F.col("value")))
    v, _ = J.parse_object(F.col("_text"))
    return df.withColumn("_v", v)


def topic_health(spark: SparkSession, base: str) -> DataFrame:
    """Per topic of all 13: positions, undecodable values, key mismatches and dead-letter depth."""
    m = spread(read_table(utc(spark), base, "messages"))
    p = _light_parse(m)
    sub = J.Value(J.get(F.col("_v"), "subscription_id")).s
    mismatch = (F.col("_v").isNotNull() & sub.isNotNull()
                & (F.col("key").isNull() | (F.lower(F.col("key").cast("string")) != F.lower(sub))))
    pos = E.distinct_positions(p.select(*POS, F.col("_v").isNull().alias("_bad"),
                                        F.coalesce(mismatch, F.lit(False)).alias("_mis")))
    per = pos.groupBy("topic").agg(F.count("*").alias("messages"), F.count_if("_bad").alias("undecodable"),
                                   F.count_if("_mis").alias("key_mismatch"))
    names = spark.createDataFrame([(t,) for t in C.ALL_TOPICS], "topic string")
    j = names.join(per, "topic", "left")
    dlq = per.select(F.col("topic").alias("_dt"), F.col("messages").alias("_dm"))
    j = j.join(dlq, F.concat(j["topic"], F.lit(C.DLQ_SUFFIX)) == dlq["_dt"], "left")
    is_event = F.col("topic").isin(*C.EVENT_TOPICS)
    return j.select("topic", F.coalesce("messages", F.lit(0)).alias("messages"),
                    F.coalesce("undecodable", F.lit(0)).alias("undecodable"),
                    F.coalesce("key_mismatch", F.lit(0)).alias("key_mismatch"),
                    F.when(is_event, F.coalesce("_dm", F.lit(0))).cast("bigint").alias("dlq_depth"))


def event_mix(spark: SparkSession, base: str) -> DataFrame:
    """Observed share of each event type among decodable positions, against the expected mix."""
    p = _light_parse(_messages(spark, base))
    et = J.Value(J.get(F.col("_v"), "event_type")).s
    pos = E.distinct_positions(p.select(*POS, et.alias("event_type")))
    counts = pos.filter(F.col("event_type").isin(*C.EVENT_TYPES)).groupBy("event_type").agg(
        F.count("*").alias("events"))
    expected = spark.createDataFrame([(t, C.EXPECTED_MIX[t]) for t in C.EVENT_TYPES],
                                     "event_type string, expected_share double")
    j = expected.join(counts, "event_type", "left").withColumn("events", F.coalesce("events", F.lit(0)))
    total = F.sum("events").over(Window.partitionBy())
    share = F.try_divide(F.col("events").cast("double"), total.cast("double"))
    return j.select("event_type", F.col("events").cast("bigint").alias("events"), share.alias("share"),
                    "expected_share", (share - F.col("expected_share")).alias("deviation"))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: rows, distinct positions, redelivered rows, and positions resending an earlier value."""
    m = read_table(utc(spark), base, "messages")
    rows = m.groupBy("topic").agg(F.count("*").alias("rows"))
    pos = E.distinct_positions(m.select(*POS, F.sha2(F.col("value"), 256).alias("_h")))
    per_value = pos.groupBy("topic", "_h").agg(F.count("*").alias("_n"))
    per_topic = per_value.groupBy("topic").agg(F.sum("_n").alias("positions"),
                                               F.sum(F.col("_n") - 1).alias("resent_values"))
    j = rows.join(per_topic, "topic", "left")
    return j.select("topic", "rows", F.col("positions").cast("bigint"),
                    (F.col("rows") - F.col("positions")).cast("bigint").alias("redelivered_rows"),
                    F.col("resent_values").cast("bigint"))


def arrival_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Lag of append time behind event time per topic: late and negative counts, median, p99, max."""
    m = _messages(spark, base)
    p = _light_parse(m)
    occ = J.time_value(J.Value(J.get(F.col("_v"), "occurred_at")).s)
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(occ)) / F.lit(1_000_000.0)
    pos = E.distinct_positions(p.select(*POS, lag.alias("lag")))
    pos = pos.filter(F.col("lag").isNotNull())
    agg = pos.groupBy("topic").agg(F.count("*").alias("messages"), F.count_if(F.col("lag") > 3600).alias("late"),
                                   F.count_if(F.col("lag") < 0).alias("negative"), F.max("lag").alias("max_lag"))
    pct = exact_percentiles(pos, ["topic"], "lag", {"p50_lag": 0.5, "p99_lag": 0.99})
    return agg.join(pct, "topic", "left").select("topic", "messages", "late", "negative", "p50_lag", "p99_lag",
                                                 "max_lag")


# Reference SQL (DuckDB, tables as views) for the redelivery report.
REDELIVERY_REPORT_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", value FROM messages),
per_value AS (SELECT topic, value, COUNT(*) AS n FROM pos GROUP BY topic, value)
SELECT r.topic, r.rows, p.positions, r.rows - p.positions AS redelivered_rows, p.resent_values
FROM (SELECT topic, COUNT(*) AS rows FROM messages GROUP BY topic) r
JOIN (SELECT topic, SUM(n) AS positions, SUM(n - 1) AS resent_values FROM per_value GROUP BY topic) p
  USING (topic)
"""

# Distinct positions of the six event topics with their value as a JSON object, NULL when the bytes are not
# valid UTF-8 holding exactly one object; shared by the routing, envelope and mix reference SQL below.
_EVENT_OBJECTS_CTE = """
m AS (
  SELECT DISTINCT topic, partition, "offset", value FROM messages
  WHERE topic IN ('sub.new_subscription', 'sub.renewal', 'sub.cancellation', 'sub.refund', 'sub.expiry',
                  'sub.extension')
), t AS (
  SELECT topic, partition, "offset", try(decode(value)) AS txt FROM m
), o AS (
  SELECT topic, partition, "offset",
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS obj
  FROM t
)"""


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(obj, '$.{key}') = 'VARCHAR' THEN json_extract_string(obj, '$.{key}') END"


# Routing of each position by the event type written in its payload.
TOPIC_ROUTE_SQL = f"""
WITH {_EVENT_OBJECTS_CTE}, r AS (
  SELECT topic, partition, "offset", {_json_string("event_type")} AS event_type FROM o
)
SELECT topic, partition, "offset", event_type,
       CASE WHEN event_type IN ('new_subscription', 'renewal', 'cancellation', 'refund', 'expiry', 'extension')
            THEN 'sub.' || event_type END AS route_topic,
       coalesce(topic = 'sub.' || event_type
                AND event_type IN ('new_subscription', 'renewal', 'cancellation', 'refund', 'expiry',
                                   'extension'), false) AS on_route
FROM r
"""

# The seven envelope fields of each position, JSON strings only, as written.
ENVELOPE_PEEK_SQL = f"""
WITH {_EVENT_OBJECTS_CTE}
SELECT topic, partition, "offset",
       {_json_string("event_id")} AS event_id,
       {_json_string("event_type")} AS event_type,
       {_json_string("event_version")} AS event_version,
       {_json_string("occurred_at")} AS occurred_at,
       {_json_string("subscription_id")} AS subscription_id,
       {_json_string("customer_id")} AS customer_id,
       {_json_string("idempotency_key")} AS idempotency_key
FROM o
"""

# Observed share of each event type among decodable positions, against the expected mix.
EVENT_MIX_SQL = f"""
WITH {_EVENT_OBJECTS_CTE}, typed AS (
  SELECT {_json_string("event_type")} AS event_type FROM o
), expected(event_type, expected_share) AS (
  VALUES ('renewal', 0.40), ('new_subscription', 0.25), ('expiry', 0.15), ('cancellation', 0.10),
         ('refund', 0.07), ('extension', 0.03)
), counts AS (
  SELECT e.event_type, CAST(e.expected_share AS DOUBLE) AS expected_share,
         (SELECT count(*) FROM typed t WHERE t.event_type = e.event_type) AS events
  FROM expected e
)
SELECT event_type, events, events / sum(events) OVER () AS share, expected_share,
       events / sum(events) OVER () - expected_share AS deviation
FROM counts
"""

# Per-topic health of all 13 topics: positions, undecodable values, keys differing from the payload
# subscription, and the depth of each event topic's dead-letter topic.
TOPIC_HEALTH_SQL = """
WITH names(topic) AS (
  VALUES ('sub.new_subscription'), ('sub.renewal'), ('sub.cancellation'), ('sub.refund'), ('sub.expiry'),
         ('sub.extension'), ('sub.new_subscription.dlq'), ('sub.renewal.dlq'), ('sub.cancellation.dlq'),
         ('sub.refund.dlq'), ('sub.expiry.dlq'), ('sub.extension.dlq'), ('sub.audit_log')
), m AS (
  SELECT DISTINCT topic, partition, "offset", key, value FROM messages
), t AS (
  SELECT topic, key, try(decode(value)) AS txt FROM m
), o AS (
  SELECT topic, key, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS obj
  FROM t
), s AS (
  SELECT topic, key, obj,
         CASE WHEN json_type(obj, '$.subscription_id') = 'VARCHAR'
              THEN json_extract_string(obj, '$.subscription_id') END AS sub
  FROM o
), per AS (
  SELECT topic, count(*) AS messages, count(*) FILTER (WHERE obj IS NULL) AS undecodable,
         count(*) FILTER (WHERE obj IS NOT NULL AND sub IS NOT NULL
                          AND (key IS NULL OR try(decode(key)) IS NULL
                               OR lower(decode(key)) <> lower(sub))) AS key_mismatch
  FROM s GROUP BY topic
)
SELECT n.topic, coalesce(p.messages, 0) AS messages, coalesce(p.undecodable, 0) AS undecodable,
       coalesce(p.key_mismatch, 0) AS key_mismatch,
       CASE WHEN n.topic NOT LIKE '%.dlq' AND n.topic <> 'sub.audit_log'
            THEN coalesce(d.messages, 0) END AS dlq_depth
FROM names n
LEFT JOIN per p ON p.topic = n.topic
LEFT JOIN per d ON d.topic = n.topic || '.dlq'
"""

# Keys outside each event type's closed schema (the envelope plus the type's own fields), sorted as written.
SCHEMA_DRIFT_SQL = f"""
WITH {_EVENT_OBJECTS_CTE}, typed AS (
  SELECT topic, partition, "offset", {_json_string("event_type")} AS event_type, json_keys(obj) AS keys
  FROM o WHERE obj IS NOT NULL
), extra AS (
  SELECT topic, partition, "offset", event_type,
         list_sort(list_filter(keys, lambda k: NOT list_contains(
           ['event_id', 'event_type', 'event_version', 'occurred_at', 'subscription_id', 'customer_id',
            'idempotency_key'] ||
           CASE event_type
             WHEN 'new_subscription' THEN ['plan', 'amount_usd', 'expires_at', 'auto_renew', 'source']
             WHEN 'renewal' THEN ['plan', 'amount_usd', 'previous_expiry', 'new_expiry', 'renewal_attempt']
             WHEN 'cancellation' THEN ['reason', 'cancelled_by', 'effective_date', 'refund_eligible']
             WHEN 'refund' THEN ['transaction_id', 'refund_amount', 'original_amount', 'reason', 'initiated_by']
             WHEN 'expiry' THEN ['plan', 'expired_at', 'auto_renew']
             WHEN 'extension' THEN ['extended_by_days', 'previous_expiry', 'new_expiry', 'reason', 'extended_by']
           END, k))) AS extra_keys
  FROM typed
  WHERE event_type IN ('new_subscription', 'renewal', 'cancellation', 'refund', 'expiry', 'extension')
)
SELECT topic, partition, "offset", event_type, extra_keys FROM extra WHERE len(extra_keys) > 0
"""
