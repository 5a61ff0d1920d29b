"""Laws of the jobs over the smallest real tables: reruns, round trips and validity of what they publish."""

import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F
from subcycle.operators import events as E
from subcycle.plans import lifecycle, publish, revenue, tables
from subcycle.sources import schemas as S
from subcycle.sources.tables import read_table, read_version
from subcycle.sources.topics import read_topics


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_ingest_accounts_for_every_position_and_reruns_identically(spark, sf_small):
    out1, out2 = tempfile.mkdtemp(prefix="ingest-"), tempfile.mkdtemp(prefix="ingest-")
    o1 = lifecycle.ingest_batch(spark, sf_small, out_dir=out1)
    positions = E.distinct_positions(E.validate(read_table(spark, sf_small, "messages")
                                                .filter(F.col("topic").isin(*[f"sub.{t}" for t in
                                                                              ("new_subscription", "renewal",
                                                                               "cancellation", "refund", "expiry",
                                                                               "extension")]))))
    assert o1.count() == positions.count()
    assert o1.select("topic", "partition", "offset").distinct().count() == o1.count()
    o2 = lifecycle.ingest_batch(spark, sf_small, out_dir=out2)
    assert rows(o1) == rows(o2)
    for name in ("subscriptions", "transactions", "lifecycle_events", "dlq_events"):
        a = read_version(spark, out1, name, S.TABLES[name])
        b = read_version(spark, out2, name, S.TABLES[name])
        assert rows(a) == rows(b)
    prior = read_table(spark, sf_small, "transactions").count()
    applied = o1.filter(F.col("outcome") == "applied").count()
    assert read_version(spark, out1, "transactions", S.TRANSACTIONS).count() == prior + applied


def test_refund_rounding_is_half_even(spark):
    df = spark.createDataFrame([("0.50", "0.25"), ("9.99", "0.50"), ("4.99", "0.25")], "o string, f string")
    got = [str(r[0]) for r in df.select(F.bround(F.col("o").cast("decimal(10,2)") * F.col("f").cast(
        "decimal(3,2)"), 2).cast("decimal(10,2)")).collect()]
    assert got == ["0.12", "5.00", "1.25"]


def test_topic_sink_reads_back_and_retry_leaves_one_copy(spark, sf_small):
    out = tempfile.mkdtemp(prefix="sink-")
    first = rows(publish.topic_sink(spark, sf_small, out_dir=out))
    again = publish.topic_sink(spark, sf_small, out_dir=out)
    assert first == rows(again)
    encoded = publish.encoded_events(spark, sf_small)
    assert len(first) == encoded.count()
    per = again.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                 F.count("*").alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per)


def test_audit_messages_decode_to_history_rows(spark, sf_small):
    out = lifecycle.audit_sink(spark, sf_small, out_dir=tempfile.mkdtemp(prefix="audit-"))
    schema = ("subscription_id string, id bigint, customer_id string, event_type string, previous_status string, "
              "new_status string, performed_by string, created_at string, event_payload string")
    back = out.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select(
        "r.subscription_id", "r.id", "r.customer_id", "r.event_type", "r.previous_status", "r.new_status",
        "r.performed_by", F.to_timestamp("r.created_at").alias("created_at"), "r.event_payload")
    log = lifecycle.lifecycle_log_rows(spark, sf_small).select(
        "subscription_id", "id", "customer_id", "event_type", "previous_status", "new_status", "performed_by",
        "created_at", "event_payload")
    assert rows(back) == rows(log)


def test_mrr_bridge_adds_up(spark, sf_small):
    for r in revenue.mrr_movement(spark, sf_small).collect():
        assert r["ending_mrr"] == (r["starting_mrr"] + r["new_mrr"] + r["expansion_mrr"] - r["contraction_mrr"]
                                   - r["churned_mrr"])


def test_daily_actives_match_month_starts(spark, sf_small):
    """End of Jan 31 is the instant the February bridge starts from."""
    daily = {r["day"].isoformat(): r for r in revenue.active_subscribers_daily(spark, sf_small).collect()}
    assert len(daily) == 90
    months = {r["month"].isoformat(): r for r in revenue.mrr_movement(spark, sf_small).collect()}
    assert daily["2025-01-31"]["mrr_usd"] == months["2025-02-01"]["starting_mrr"]
    assert daily["2025-03-31"]["mrr_usd"] == months["2025-03-01"]["ending_mrr"]


def test_upsert_touch_stamps_changed_rows_only(spark, sf_small):
    as_of = datetime(2025, 4, 15, tzinfo=timezone.utc)
    merged = {r["id"]: r for r in lifecycle.upsert_touch(spark, sf_small, as_of=as_of,
                                                          out_dir=tempfile.mkdtemp(prefix="upsert-")).collect()}
    stored = {r["id"]: r for r in read_table(spark, sf_small, "subscriptions").collect()}
    groups = lifecycle.replay(spark, sf_small, keep_unmatched=True)
    changed = {r["subscription_id"] for r in groups.filter("has_row and applied_count > 0").collect()}
    stamp = as_of.replace(tzinfo=None)
    for sid, r in merged.items():
        if sid in changed:
            assert r["updated_at"] == stamp
            if sid in stored:
                assert r["created_at"] == stored[sid]["created_at"]
        else:
            assert r == stored[sid]
    assert set(stored) <= set(merged)


def test_summary_counts_history(spark, sf_small):
    s = tables.subscription_summary(spark, sf_small)
    total = s.agg(F.sum("event_count")).first()[0]
    hist = read_table(spark, sf_small, "lifecycle_events")
    subs = read_table(spark, sf_small, "subscriptions")
    cust = read_table(spark, sf_small, "customers")
    kept = subs.join(cust, subs["customer_id"] == cust["id"], "left_semi")
    assert total == hist.join(kept, hist["subscription_id"] == kept["id"], "left_semi").count()
