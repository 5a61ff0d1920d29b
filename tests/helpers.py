"""Builders of small message and table frames for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from subcycle.sources import schemas as S

UTC = timezone.utc
SUB_A = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"
CUST_1 = "11111111-1111-1111-1111-111111111111"


def event(kind: str, n: int = 1, sub: str = SUB_A, occurred_at: str = "2025-01-15T10:00:00+00:00",
          **fields) -> dict:
    """A valid event of the given type (made up for the tests), with fields overridden or removed."""
    base = {"event_id": f"e-{n}", "event_type": kind, "event_version": "1.0", "occurred_at": occurred_at,
            "subscription_id": sub, "customer_id": CUST_1, "idempotency_key": f"k-{n}"}
    payloads = {
        "new_subscription": {"plan": "premium", "amount_usd": "9.99", "expires_at": "2025-02-14T00:00:00+00:00",
                             "auto_renew": True, "source": "web"},
        "renewal": {"plan": "premium", "amount_usd": "9.99", "previous_expiry": "2025-01-15T00:00:00+00:00",
                    "new_expiry": "2025-02-14T00:00:00+00:00", "renewal_attempt": 1},
        "cancellation": {"reason": "user_requested", "cancelled_by": "user",
                         "effective_date": "2025-01-15T00:00:00+00:00", "refund_eligible": False},
        "refund": {"transaction_id": "t-1", "refund_amount": "4.99", "original_amount": "9.99",
                   "reason": "cs_goodwill", "initiated_by": "cs_agent:1042"},
        "expiry": {"plan": "premium", "expired_at": "2025-01-15T00:00:00+00:00", "auto_renew": False},
        "extension": {"extended_by_days": 7, "previous_expiry": "2025-01-15T00:00:00+00:00",
                      "new_expiry": "2025-01-22T00:00:00+00:00", "reason": "goodwill", "extended_by": "cs_agent:7"},
    }
    out = {**base, **payloads.get(kind, {})}
    for k, v in fields.items():
        if v is REMOVE:
            out.pop(k, None)
        else:
            out[k] = v
    return out


REMOVE = object()


def messages(spark: SparkSession, values: list, topic: str | None = None, key: bytes | None = None) -> DataFrame:
    """Message rows at offsets 0..n-1 of one partition; dict values are serialized as JSON."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            raw = json.dumps(v).encode()
            t = topic or f"sub.{v.get('event_type')}"
        else:
            raw = v if isinstance(v, bytes) else str(v).encode()
            t = topic or "sub.renewal"
        rows.append((t, key, raw, 0, i, datetime(2025, 1, 20, tzinfo=UTC)))
    return spark.createDataFrame(rows, S.MESSAGE)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given tables (lists of tuples in the declared schemas) as `<name>.parquet` files."""
    for name in S.TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, S.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
