"""Service-log queries: typed log rows, latency against the 500 ms target, deliveries, dead-letter search."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonv as J
from ..operators.ordering import exact_percentiles, join_null_safe, keep_where
from ..session import stored, utc
from ..sources.tables import read_table
from ..sources.topics import spread
from .messages import _light_parse, _messages

log = logging.getLogger(__name__)

KINDS = {
    "kafka message received": "received",
    "kafka message processed": "processed",
    "kafka message failed": "failed",
    "routing message to DLQ": "dlq",
    "Kafka delivery confirmed": "delivered",
    "Kafka delivery failed": "delivery_failed",
}
STRINGS = ("level", "service", "logger", "msg", "event_type", "event_id", "subscription_id", "dlq_reason", "error",
           "exc_info")
KEYS = ("ts", "kafka_topic", "source_topic", "topic", "kafka_partition", "partition", "kafka_offset", "offset",
        "duration_ms", "success", "retry_count") + STRINGS
LATENCY_BUCKETS = (50, 100, 250, 500, 1000)
TARGET_MS = 500


def _num(v: J.Value, typ: str) -> F.Column:
    ints = v.t.isin(*J.INT_TYPES)
    if typ == "double":
        ok = ints | v.t.startswith("DECIMAL") | (v.t == "DOUBLE")
    else:
        ok = ints
    return F.when(ok, F.try_variant_get(v.x, "$", typ))


def scan_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the JSON-object log lines, with a `_ok` flag telling which lines were objects."""
    df = lines.withColumn("_text", F.col("line"))
    v, _ = J.parse_object(F.col("_text"))
    df = df.withColumn("_v", v).withColumn("_f", F.when(F.col("_v").isNotNull(), J.get_all(F.col("_v"), KEYS)))
    val = {k: J.Value(F.col("_f")[k]) for k in KEYS}
    kind = F.create_map(*[x for m, k in KINDS.items() for x in (F.lit(m), F.lit(k))])
    msg = val["msg"].s
    topic = F.coalesce(val["kafka_topic"].s, val["source_topic"].s, val["topic"].s)
    return df.select(
        "log_file", J.time_value(val["ts"].s).alias("ts"),
        *[val[k].s.alias(k) for k in ("level", "service", "logger", "msg")],
        F.coalesce(F.try_element_at(kind, msg), F.lit("other")).alias("kind"),
        topic.alias("topic"),
        F.coalesce(_num(val["kafka_partition"], "int"), _num(val["partition"], "int")).alias("partition"),
        F.coalesce(_num(val["kafka_offset"], "bigint"), _num(val["offset"], "bigint")).alias("offset"),
        *[val[k].s.alias(k) for k in ("event_type", "event_id", "subscription_id")],
        _num(val["duration_ms"], "double").alias("duration_ms"),
        F.when(val["success"].t == "BOOLEAN", F.try_variant_get(val["success"].x, "$", "boolean")).alias("success"),
        val["dlq_reason"].s.alias("dlq_reason"), _num(val["retry_count"], "int").alias("retry_count"),
        val["error"].s.alias("error"), val["exc_info"].s.alias("exc_info"),
        F.col("_v").isNotNull().alias("_ok"))


def log_rows(spark: SparkSession, base: str) -> DataFrame:
    return keep_where(scan_lines(spread(read_table(utc(spark), base, "service_logs"))), "_ok")


def log_scan(spark: SparkSession, base: str, count_rejected: bool = True) -> DataFrame:
    """Typed log rows; the number of lines that are not JSON objects is counted and logged."""
    lines = spread(read_table(utc(spark), base, "service_logs"))
    if count_rejected:
        bad = scan_lines(lines).agg(F.count_if(~F.col("_ok")).alias("n")).first()["n"]
        log.info("service log lines that are not JSON objects: %d", bad)
    return keep_where(scan_lines(lines), "_ok")


def _latency_input(spark: SparkSession, base: str) -> DataFrame:
    rows = log_rows(spark, base)
    return rows.filter(F.col("kind").isin("processed", "failed") & F.col("duration_ms").isNotNull())


def latency_sla(spark: SparkSession, base: str) -> DataFrame:
    """Latency histogram, exact median and p99 and failures per service and event type."""
    rows = stored(_latency_input(spark, base).select("service", "event_type", "kind", "duration_ms"), "latencies")
    d = F.col("duration_ms")
    edges = (0,) + LATENCY_BUCKETS
    buckets = [F.count_if((d >= lo) & (d < hi)) for lo, hi in zip(edges, LATENCY_BUCKETS)]
    buckets.append(F.count_if(d >= LATENCY_BUCKETS[-1]))
    agg = rows.groupBy("service", "event_type").agg(F.count("*").alias("lines"),
                                                    F.count_if(F.col("kind") == "failed").alias("failures"),
                                                    F.array(*buckets).alias("histogram"))
    pct = exact_percentiles(rows, ["service", "event_type"], "duration_ms", {"p50": 0.5, "p99": 0.99})
    j = join_null_safe(agg, pct, ["service", "event_type"], "left")
    return j.select("service", "event_type", "lines", "failures", "p50", "p99", "histogram",
                    (F.col("p99") < TARGET_MS).alias("meets_target"))


def latency_sla_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p99 per group from mergeable quantile sketches (rank error 1/accuracy)."""
    rows = _latency_input(spark, base)
    g = rows.groupBy("service", "event_type").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("duration_ms", [0.5, 0.99], accuracy).alias("_p"))
    return g.select("service", "event_type", "lines", F.col("_p")[0].alias("p50_approx"),
                    F.col("_p")[1].alias("p99_approx"), (F.col("_p")[1] < TARGET_MS).alias("meets_target"))


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    rows = log_rows(spark, base).filter(F.col("kind").isin("delivered", "delivery_failed"))
    delivered = F.col("kind") == "delivered"
    return rows.groupBy("topic", "partition").agg(
        F.count_if(delivered).alias("confirmed"), F.count_if(~delivered).alias("failed"),
        F.max(F.when(delivered, F.col("offset"))).alias("max_offset"))


def dlq_log_search(spark: SparkSession, base: str, subscription_id: str | None = None,
                   as_of: datetime | None = None) -> DataFrame:
    """Dead-letter log lines of a subscription's events in the hour up to `as_of`.

    Log lines carry no subscription id, so they are matched through the event ids of the subscription's
    messages. With no subscription or time given, every subscription and every time is searched.
    """
    p = _light_parse(_messages(spark, base))
    f = J.get_all(F.col("_v"), ("event_id", "subscription_id"))
    ids = p.select(J.Value(f["event_id"]).s.alias("_eid"), F.lower(J.Value(f["subscription_id"]).s).alias("_sid"))
    keep = F.col("_eid").isNotNull()
    if subscription_id is not None:
        keep = keep & F.coalesce(F.col("_sid") == subscription_id.lower(), F.lit(False))
    ids = keep_where(ids.withColumn("_k", keep), "_k").select("_eid").distinct()
    rows = log_rows(spark, base).filter(F.col("kind") == "dlq")
    if as_of is not None:
        end = F.lit(as_of).cast("timestamp")
        rows = rows.filter((F.col("ts") > end - F.expr("INTERVAL 1 HOUR")) & (F.col("ts") <= end))
    hits = rows.join(ids, rows["event_id"] == ids["_eid"], "left_semi")
    return hits.select("ts", "log_file", "event_id", F.col("topic").alias("source_topic"), "dlq_reason",
                       "retry_count")
