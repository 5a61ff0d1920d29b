"""Validation rules, one change to a valid event per case, and the decode/encode round trip."""

import json

import pytest

from helpers import REMOVE, event, messages
from subcycle.operators import events as E


def errors(spark, values, topic=None):
    rows = E.validate(messages(spark, values, topic)).orderBy("offset").collect()
    return [r["error_fields"] for r in rows]


CASES = [
    ("valid renewal", event("renewal"), []),
    ("truncated json", json.dumps(event("renewal"))[:40], ["value"]),
    ("json array", json.dumps([event("renewal")]), ["value"]),
    ("invalid utf-8", b'{"event_type": "renewal", "x": "\xff"}', ["value"]),
    ("single quotes", "{'event_type': 'renewal'}", ["value"]),
    ("trailing text", json.dumps(event("renewal")) + " x", ["value"]),
    ("trailing bracket", json.dumps(event("renewal")) + "]", ["value"]),
    ("repeated key", '{"event_type": "renewal", "event_type": "renewal"}', ["value"]),
    ("unknown type", event("renewal", event_type="upgrade"), ["event_type"]),
    ("extra key", event("renewal", coupon="X"), ["coupon"]),
    ("other type field", event("renewal", source="web"), ["source"]),
    ("absent subscription", event("renewal", subscription_id=REMOVE), ["subscription_id"]),
    ("bad subscription", event("renewal", subscription_id="abc"), ["subscription_id"]),
    ("upper-case subscription", event("renewal", subscription_id="AAAAAAAA-AAAA-AAAA-AAAA-AAAAAAAAAAAA"), []),
    ("event id not a uuid", event("renewal", event_id="e-1"), []),
    ("occurred yesterday", event("renewal", occurred_at="yesterday"), ["occurred_at"]),
    ("occurred year only", event("renewal", occurred_at="2024"), ["occurred_at"]),
    ("occurred impossible date", event("renewal", occurred_at="2024-02-30T00:00:00"), ["occurred_at"]),
    ("occurred number", event("renewal", occurred_at=1700000000), ["occurred_at"]),
    ("occurred zone-less", event("renewal", occurred_at="2024-01-15T10:00:00"), []),
    ("occurred date only", event("renewal", occurred_at="2024-01-15"), []),
    ("plan gold", event("renewal", plan="gold"), ["plan"]),
    ("plan wrong case", event("renewal", plan="Basic"), ["plan"]),
    ("plan trailing space", event("renewal", plan="premium "), ["plan"]),
    ("amount zero", event("renewal", amount_usd="0"), ["amount_usd"]),
    ("amount negative", event("renewal", amount_usd="-1.00"), ["amount_usd"]),
    ("amount three places", event("renewal", amount_usd="9.999"), ["amount_usd"]),
    ("amount text", event("renewal", amount_usd="abc"), ["amount_usd"]),
    ("amount too large", event("renewal", amount_usd="100000000.00"), ["amount_usd"]),
    ("amount as number", event("renewal", amount_usd=9.99), []),
    ("amount null", event("renewal", amount_usd=None), ["amount_usd"]),
    ("source absent", event("new_subscription", source=REMOVE), []),
    ("source null", event("new_subscription", source=None), ["source"]),
    ("auto_renew absent on new", event("new_subscription", auto_renew=REMOVE), []),
    ("auto_renew absent on expiry", event("expiry", auto_renew=REMOVE), ["auto_renew"]),
    ("auto_renew as string", event("expiry", auto_renew="true"), []),
    ("auto_renew as number", event("expiry", auto_renew=1), ["auto_renew"]),
    ("attempt zero", event("renewal", renewal_attempt=0), ["renewal_attempt"]),
    ("attempt as digits", event("renewal", renewal_attempt="2"), []),
    ("days zero", event("extension", extended_by_days=0), ["extended_by_days"]),
    ("new expiry before previous", event("renewal", new_expiry="2024-01-01T00:00:00+00:00"), []),
    ("refund above original", event("refund", refund_amount="10.00", original_amount="9.99"), ["refund_amount"]),
    ("refund equal to original", event("refund", refund_amount="9.99", original_amount="9.99"), []),
    ("cancellation reason chargeback", event("cancellation", reason="chargeback"), ["reason"]),
    ("long actor", event("cancellation", cancelled_by="x" * 2000), []),
    ("event id null", event("renewal", event_id=None), ["event_id"]),
    ("two faults", event("renewal", plan="gold", coupon=1), ["coupon", "plan"]),
]


@pytest.fixture(scope="module")
def case_errors(spark):
    return errors(spark, [c[1] for c in CASES])


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_validation_case(case_errors, i):
    assert case_errors[i] == CASES[i][2]


def test_topic_does_not_affect_validity(spark):
    assert errors(spark, [event("refund")], topic="sub.renewal") == [[]]


def test_defaults_fill_absent_not_null(spark):
    v = event("new_subscription", source=REMOVE, auto_renew=REMOVE, event_version=REMOVE)
    r = E.defaults_report(messages(spark, [v])).collect()[0]
    assert r["filled_fields"] == ["auto_renew", "event_version", "source"]
    assert (r["source"], r["auto_renew"], r["event_version"]) == ("web", "true", "1.0")
    r = E.defaults_report(messages(spark, [event("new_subscription", source=None)])).collect()[0]
    assert r["source"] is None and r["filled_fields"] == []


def test_generated_ids_are_per_position(spark):
    v = event("renewal", event_id=REMOVE, idempotency_key=REMOVE)
    d = E.decode(messages(spark, [v, v])).select("event_id", "idempotency_key").collect()
    assert d[0]["event_id"] != d[1]["event_id"] and d[0]["idempotency_key"] != d[1]["idempotency_key"]


def test_timestamps_normalize_to_utc(spark):
    v = event("renewal", occurred_at="2025-01-05T10:00:00.5+05:30", previous_expiry="2025-01-05",
              new_expiry="2025-02-30T00:00:00")
    rows = {r["field"]: r for r in E.timestamp_fields(messages(spark, [v])).collect()}
    assert rows["occurred_at"]["iso"] == "2025-01-05T04:30:00.500000+00:00"
    assert rows["previous_expiry"]["iso"] == "2025-01-05T00:00:00.000000+00:00"
    assert not rows["new_expiry"]["ok"] and rows["new_expiry"]["ts"] is None


def test_money_fields(spark):
    vals = [event("renewal", amount_usd=x) for x in ("9.99", 9.99, "10", "0.5", "0", "9.999", "abc", True)]
    got = [(r["raw"], r["ok"], None if r["amount"] is None else str(r["amount"]))
           for r in E.money_fields(messages(spark, vals)).orderBy("offset").collect()]
    assert got == [("9.99", True, "9.99"), ("9.99", True, "9.99"), ("10", True, "10.00"), ("0.5", True, "0.50"),
                   ("0", False, None), ("9.999", False, None), ("abc", False, None), ("true", False, None)]


def test_money_is_never_rounded_to_fit(spark):
    """Made-up amounts: a digit far behind the point is still a digit."""
    amounts = ["9.99", "9.990000000000000000000", "9.990000000000000000001"]
    m = messages(spark, [event("renewal", n=i, amount_usd=a) for i, a in enumerate(amounts)])
    got = E.decode_validated(m).select("offset", "valid").collect()
    assert {r["offset"]: r["valid"] for r in got} == {0: True, 1: True, 2: False}
