"""Every job over one small made-up service, with results worked out by hand."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from helpers import CUST_1, REMOVE, SUB_A, event, messages, write_tables
from pyspark.sql import functions as F

from subcycle.functions.keys import idempotency_key
from subcycle.plans import lifecycle, logs, revenue, tables
from subcycle.plans import messages as M

B, C, D, E, G, H = (f"{c * 8}-{c * 4}-{c * 4}-{c * 4}-{c * 12}" for c in "bcdef9")
ABSENT = "99999999-0000-0000-0000-000000000000"


def day(month, d, hour=10):
    return datetime(2025, month, d, hour)


def on(month, d):
    return f"2025-{month:02d}-{d:02d}T10:00:00+00:00"


def usd(text):
    return Decimal(text)


EVENTS = [
    event("new_subscription", 1, occurred_at=on(1, 2), source=REMOVE),
    event("renewal", 2, occurred_at=on(1, 10), plan="enterprise", amount_usd="25.99"),
    event("renewal", 3, occurred_at=on(2, 10), plan="basic", amount_usd="4.99", renewal_attempt=3_000_000_000),
    event("cancellation", 4, occurred_at=on(2, 20), reason="cs_initiated", cancelled_by="cs_agent:7"),
    event("refund", 5, occurred_at=on(2, 21), transaction_id="e-2", refund_amount="27.00", original_amount="29.99"),
    event("refund", 6, occurred_at=on(2, 22), transaction_id="t-9", refund_amount="9.00", initiated_by="cs_agent:7"),
    event("expiry", 7, B, on(1, 15)),
    event("expiry", 8, C, on(1, 15), auto_renew=True),
    b"no event",
    event("renewal", 2, occurred_at=on(1, 10), plan="enterprise", amount_usd="25.99"),
    event("new_subscription", 9, D, on(2, 1), plan="basic", amount_usd="4.99", source="partner"),
    event("cancellation", 10, D, on(2, 5), cancelled_by="cs_agent:7"),
]
LINES = [
    {"msg": "kafka message processed", "duration_ms": 100, "success": True},
    {"msg": "kafka message processed", "duration_ms": 300, "success": True},
    {"msg": "kafka message failed", "duration_ms": 1000, "success": False},
    {"msg": "Kafka delivery confirmed", "topic": "sub.renewal", "partition": 0, "offset": 5},
    {"msg": "Kafka delivery failed", "topic": "sub.renewal", "partition": 0, "error": "timeout"},
    {"msg": "routing message to DLQ", "source_topic": "sub.expiry", "event_id": "e-8", "dlq_reason": "refused", "retry_count": 0},
    {"level": "INFO"},
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    rows = [tuple(r) for r in messages(spark, EVENTS).collect()]
    stored = lambda i, status, auto, expires: (i, CUST_1, "premium", status, day(1, 1), expires, None, usd("9.99"), auto, day(1, 1), day(1, 1))
    charge = lambda i, sub, kind, plan, term, attempt, outcome, at, expiry: (
        i, sub, CUST_1, kind, plan, term, usd("20.00"), attempt, outcome, at, expiry, None, None)
    request = lambda i, action, sub, tx, role, days, fraction, reason: (i, action, sub, tx, 7, role, day(3, 1), days, fraction, reason, None)
    return write_tables(
        spark, str(tmp_path_factory.mktemp("worked")),
        messages=[*rows, ("sub.renewal.dlq", None, rows[1][2], 0, 0, day(1, 20)), rows[2]],
        subscriptions=[stored(B, "active", False, day(1, 15)), stored(E, "active", True, day(2, 1)), stored(G, "active", True, day(2, 1)),
                       stored(H, "active", False, day(2, 1))],
        transactions=[("t-1", E, CUST_1, "new_subscription", "success", usd("0.50"), "k-9", None, None, None, day(1, 1), "{}")],
        charges=[charge("c-1", E, "purchase", "premium", 90, 1, "succeeded", day(1, 5), None)] * 2 + [
            charge("c-2", E, "purchase", None, 90, 1, "succeeded", day(1, 5), None),
            charge("c-3", E, "renewal", "basic", 30, 2, "succeeded", day(1, 20), day(1, 31)),
            *[charge(f"c-{i}", E, "renewal", "premium", 30, i - 3, "failed", day(2, i), day(2, 1)) for i in (4, 5, 6)]],
        support_requests=[
            request("r-1", " Extend ", E.upper(), None, "agent", 7, None, "goodwill"), request("r-2", "cancel", E, None, "Admin", None, None, "other"),
            request("r-3", "refund", None, "t-1", "admin", None, usd("0.25"), "billing_error"),
            request("r-4", "refund", None, "t-1", "agent", None, None, "billing_error"),
            request("r-5", "refund", None, "t-8", "admin", None, None, "billing_error"), request("r-6", "extend", ABSENT, None, "agent", 7, None, "goodwill")],
        service_logs=[("consumer-1.log", json.dumps({"ts": on(1, 15), "service": "consumer", "event_type": "renewal"} | line)) for line in LINES] +
                     [("consumer-1.log", "no json")])


def rows(df, *columns):
    found = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_topics_keep_every_row_of_the_six_event_topics(spark, base):
    assert M.topic_source_query(spark, base).count() == 13
    assert rows(M.union_topics(spark, base), "offset") == sorted([(i,) for i in (*range(8), 9, 10, 11, 2)], key=repr)


def test_keys(spark, base):
    at = F.lit("2024-01-15T10:00:00+00:00").cast("timestamp")
    key = spark.range(1).select(idempotency_key(F.lit(SUB_A.upper()), F.lit("renewal"), at)).first()[0]
    assert key == "e9e3da8817fba9d700517d8c5dd46d79e6e9468981d14931f07cc43d4709a39c"
    first = {r["idempotency_key"]: r for r in M.dedup_first(spark, base).collect()}
    assert sorted(first) == sorted(f"k-{i}" for i in range(1, 11))
    assert (first["k-2"]["event_id"], first["k-2"]["offset"], first["k-2"]["copies"], first["k-3"]["copies"]) == ("e-2", 1, 2, 1)
    assert rows(M.dedup_against_ledger(spark, base).where("in_ledger"), "event_id") == [("e-9",)]


def test_prices_and_refunds(spark, base):
    assert rows(M.list_price_enrich(spark, base), "event_id", "tier", "list_price", "over_list") == [
        ("e-1", 1, usd("9.99"), usd("0.00")), ("e-2", 2, usd("29.99"), usd("-4.00")), ("e-3", 0, usd("4.99"), usd("0.00")),
        ("e-7", 1, usd("9.99"), None), ("e-8", 1, usd("9.99"), None), ("e-9", 0, usd("4.99"), usd("0.00"))]
    assert rows(M.refund_reconcile(spark, base)) == [("e-2", 1, usd("27.00"), True, usd("25.99"), True), ("t-9", 1, usd("9.00"), False, None, False)]
    asked = datetime(2025, 3, 1, tzinfo=timezone.utc)
    assert rows(M.refunds_by_agent(spark, base, 1042, asked), "event_id", "subscription_id", "refund_amount") == [("e-5", SUB_A, usd("27.00"))]
    assert rows(revenue.refund_eligibility(spark, base), "event_id", "support_initiated", "started_at", "within_30_days", "flag", "eligible") == [
        ("e-10", True, day(2, 1), True, False, True), ("e-4", True, day(1, 2), False, False, False)]


def test_reports_of_the_replay(spark, base):
    assert rows(revenue.revenue_by_channel(spark, base)) == [("partner", 1, usd("4.99")), ("web", 1, usd("9.99"))]
    assert rows(revenue.dunning_cohorts(spark, base)) == [(date(2025, 1, 1), "enterprise", 1, 1, 0), (date(2025, 2, 1), "basic", 1, 0, 0)]
    assert rows(revenue.churn_attribution(spark, base)) == [("cs_initiated", "agent", 1), ("user_requested", "agent", 1)]
    assert rows(revenue.expiry_cohorts(spark, base)) == [(date(2025, 1, 1), "premium", 1, 1, 0)]
    assert rows(revenue.plan_changes(spark, base), "event_id", "from_plan", "to_plan", "direction") == [
        ("e-2", "premium", "enterprise", "upgrade"), ("e-3", "enterprise", "basic", "downgrade")]


def test_dead_letters(spark, base):
    # The ledger holds the key of D's start, so that its cancellation has nothing to cancel.
    found = rows(lifecycle.dlq_route(spark, base), "offset", "source_topic", "dlq_topic", "event_payload", "retry_count", "resolved")
    payload = {i: json.dumps(EVENTS[i]) for i in (7, 11)}
    assert found == [(11, "sub.cancellation", "sub.cancellation.dlq", payload[11], 0, False), (7, "sub.expiry", "sub.expiry.dlq", payload[7], 0, False),
                     (8, "sub.renewal", "sub.renewal.dlq", "no event", 0, False)]


def test_service_logs(spark, base):
    assert rows(logs.log_scan(spark, base), "kind") == sorted([("processed",)] * 2 + [(k,) for k in ("failed", "delivered", "delivery_failed", "dlq", "other")])
    (found,) = rows(logs.latency_sla(spark, base))
    assert found[:5] == ("consumer", "renewal", 3, 1, 300.0) and found[5] == pytest.approx(986.0) and found[6:] == ([0, 0, 1, 1, 0, 1], False)
    assert rows(logs.delivery_report(spark, base)) == [("sub.renewal", 0, 1, 1, 5)]
    until = datetime(2025, 1, 15, 11, tzinfo=timezone.utc)
    assert rows(logs.dlq_log_search(spark, base, C.upper(), until.replace(hour=10)), "event_id", "source_topic", "dlq_reason") == [("e-8", "sub.expiry", "refused")]
    assert rows(logs.dlq_log_search(spark, base, C, until)) == rows(logs.dlq_log_search(spark, base, B, until)) == []


def test_an_attempt_beyond_an_int_is_valid_but_has_no_number(spark, base):
    assert rows(M.validate_renewal(spark, base), "event_id", "valid") == [("e-2", True), ("e-2", True), ("e-3", True)]
    assert rows(M.event_decode(spark, base).where("event_id = 'e-3'"), "renewal_attempt") == [(None,)]


def test_history_and_pages(spark, base, tmp_path):
    history = [(i, SUB_A, CUST_1, "renewal", "active", "active", "system", None, "{}", day(1, at)) for i, at in ((1, 3), (2, 5), (3, 5))]
    subs = [(f"s-{i}", CUST_1, "basic", "active", day(1, 1), day(2, 1), None, usd("1.00"), True, day(1, 1 + i % 3), day(1, 1)) for i in range(7)]
    folder = write_tables(spark, str(tmp_path), lifecycle_events=history, subscriptions=subs)
    assert rows(tables.subscription_history(spark, folder), "rn", "id") == [(1, 3), (2, 2), (3, 1)]
    whole = [r["id"] for r in tables.subscription_list(spark, folder).orderBy("position").collect()]
    assert whole == ["s-2", "s-5", "s-1", "s-4", "s-0", "s-3", "s-6"]
    paged, after = [], None
    for _ in range(4):
        page = tables.subscription_list(spark, folder, page_size=2, after=after).orderBy("position").collect()
        paged += [r["id"] for r in page]
        after = (page[-1]["created_at"], page[-1]["id"])
    assert paged == whole
