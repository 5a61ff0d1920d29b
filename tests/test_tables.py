"""Constraint checks on small tables with planted violations, and loading with defaults."""

import decimal
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from helpers import write_tables
from subcycle.plans import tables as T

UTC = timezone.utc
T0 = datetime(2025, 1, 1, tzinfo=UTC)
D = decimal.Decimal
C1, C2 = "11111111-1111-1111-1111-111111111111", "22222222-2222-2222-2222-222222222222"
S1, S2, S3 = ("aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa", "bbbbbbbb-bbbb-bbbb-bbbb-bbbbbbbbbbbb",
              "cccccccc-cccc-cccc-cccc-cccccccccccc")


@pytest.fixture(scope="module")
def folder(spark):
    # Made-up rows for the test: one clean row per table plus planted violations.
    return write_tables(
        spark, tempfile.mkdtemp(prefix="tables-"),
        customers=[(C1, "alice@example.com", "Alice", "IN", T0, T0),
                   (C2, "ALICE@example.com", "x" * 300, "India", T0, T0),
                   ("33333333-3333-3333-3333-333333333333", " bob@example", None, None, T0, T0)],
        subscriptions=[(S1, C1, "premium", "active", T0, T0 + timedelta(days=30), None, D("9.99"), True, T0, T0),
                       (S2, C2, "Premium", "Active", T0, T0 - timedelta(days=1), T0, D("0.00"), True, T0, T0),
                       (S3, "99999999-9999-9999-9999-999999999999", "basic", "cancelled", T0,
                        T0 + timedelta(days=30), None, D("4.99"), False, T0, T0)],
        transactions=[("t1", S1, C1, "new_subscription", "success", D("9.99"), "k1", 1, 0, "sub.new_subscription",
                       T0, "{}"),
                      ("t2", S1, C1, "refund", "refunded", D("2.50"), "k1", None, 1, None, T0, "{}"),
                      ("t3", "dddddddd-dddd-dddd-dddd-dddddddddddd", C1, "upgrade", "done", None, None, None, None,
                       None, T0, "{}")],
        lifecycle_events=[(1, S1, C1, "new_subscription", None, "active", "system", None, "{}", T0),
                          (1, S2, C2, "renewal", "Active", "active", "x" * 101, None, "{}", T0)],
        dlq_events=[(1, "sub.renewal", "{}", None, 0, False, T0), (2, None, None, "x", 0, True, None)],
    )


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_check_columns(spark, folder):
    got = as_set(T.check_columns(spark, folder), ["table_name", "row_id", "column_name", "rule"])
    assert ("customers", C2, "name", "length") in got
    assert ("subscriptions", S2, "status", "enum") in got
    assert ("transactions", "t3", "event_type", "enum") in got and ("transactions", "t3", "status", "enum") in got
    assert ("lifecycle_events", "1", "previous_status", "enum") in got
    assert ("lifecycle_events", "1", "performed_by", "length") in got
    assert ("dlq_events", "2", "source_topic", "not_null") in got
    assert not any(r[1] == S1 for r in got)


def test_check_unique(spark, folder):
    got = as_set(T.check_unique(spark, folder), ["table_name", "column_name", "value", "occurrences"])
    assert got == {("transactions", "idempotency_key", "k1", 2), ("lifecycle_events", "id", "1", 2)}


def test_check_business_rules(spark, folder):
    got = as_set(T.check_business_rules(spark, folder), ["table_name", "rule", "row_id"])
    want = {("customers", "email_format", "33333333-3333-3333-3333-333333333333"),
            ("customers", "country_code", C2),
            ("subscriptions", "amount_positive", S2), ("subscriptions", "expiry_after_start", S2),
            ("subscriptions", "known_plan", S2), ("subscriptions", "cancelled_at_status", S2),
            ("subscriptions", "cancelled_at_status", S3),
            ("transactions", "refund_negative", "t2"), ("transactions", "kafka_lineage", "t2")}
    assert got == want


def test_check_foreign_keys(spark, folder):
    got = as_set(T.check_foreign_keys(spark, folder), ["table_name", "column_name", "row_id", "value"])
    assert got == {("subscriptions", "customer_id", S3, "99999999-9999-9999-9999-999999999999"),
                   ("transactions", "subscription_id", "t3", "dddddddd-dddd-dddd-dddd-dddddddddddd")}


def test_table_audit_is_the_union(spark, folder):
    audit = T.table_audit(spark, folder)
    checks = {r["check"] for r in audit.collect()}
    assert checks == {"columns", "unique", "business", "foreign_key"}


def test_table_load_round_trip_and_defaults(spark, folder):
    rows = {r["table_name"]: r for r in T.table_load(spark, folder).collect()}
    assert all(r["same_content"] and r["rows_in"] == r["rows_read"] for r in rows.values())
    partial = spark.createDataFrame([("x", "a@b.c", None)], "id string, email string, name string")
    loaded = T.conform(partial, "customers", T0).collect()[0]
    assert loaded["country"] == "IN" and loaded["name"] is None
    assert loaded["created_at"].replace(tzinfo=UTC) == T0


def test_a_failed_rewrite_leaves_the_committed_version(spark, tmp_path):
    from subcycle.sources.tables import committed_versions, read_version, write_version
    root, old = str(tmp_path), spark.range(3)
    write_version(old, root, "t", "1")
    before = read_version(spark, root, "t", "id long")
    with pytest.raises(Exception):
        write_version(spark.range(9).selectExpr("if(id < 5, id, raise_error('made up')) id"), root, "t", "1")
    assert committed_versions(spark, root, "t") == ["1"] and read_version(spark, root, "t", "id long").count() == 3
    write_version(spark.range(5), root, "t", "1")
    assert read_version(spark, root, "t", "id long").count() == 5 and before.count() == 3


def test_lifecycle_rules_report(spark, sf_small):
    from subcycle.plans.lifecycle import resolve_transition
    rows = {(r["current_status"], r["event_type"]): r for r in resolve_transition(spark, sf_small).collect()}
    allowed = {"new_subscription": [None], "renewal": ["active", "pending_renewal", "expired"],
               "cancellation": ["active", "pending_renewal", "suspended"], "expiry": ["active", "pending_renewal"],
               "extension": ["active", "pending_renewal", "expired", "cancelled", "suspended"],
               "refund": ["active", "cancelled", "expired"]}
    leads = {"new_subscription": "active", "renewal": "active", "cancellation": "cancelled", "expiry": "expired",
             "extension": "active", "refund": None}
    assert len(rows) == 36
    for (status, kind), r in rows.items():
        assert r["is_valid"] == (status in allowed[kind])
        assert r["new_status"] == (leads[kind] if r["is_valid"] else None)
    assert sum(r["recorded"] for r in rows.values()) > 0
