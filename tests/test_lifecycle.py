"""Lifecycle replay against the transition table, the documented cases and a plain Python fold."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import event, messages
from subcycle.functions import constants as C
from subcycle.operators import events as E
from subcycle.operators import lifecycle as L
from subcycle.sources import schemas as S

UTC = timezone.utc
T0 = datetime(2025, 1, 10, tzinfo=UTC)


def stored(spark, rows):
    """Stored subscription rows (id, status); other columns are filled with plausible values."""
    data = [(sid, "11111111-1111-1111-1111-111111111111", "premium", status, T0, T0 + timedelta(days=30), None,
             __import__("decimal").Decimal("9.99"), True, T0, T0) for sid, status in rows]
    return spark.createDataFrame(data, S.SUBSCRIPTIONS)


def uuid_of(i):
    return f"{i:08x}-0000-4000-8000-000000000000"


def replay(spark, values, subs=None):
    subs = subs if subs is not None else stored(spark, [])
    m = messages(spark, values)
    g = L.replay_from_messages(m, subs, keep_unmatched=True)
    rows = L.replay_rows(g).orderBy("subscription_id", "seq").collect()
    return rows, L.snapshot(g).collect()


def at(day, hour=0, minute=0, second=0):
    return (T0 + timedelta(days=day, hours=hour, minutes=minute, seconds=second)).isoformat()


def test_transition_table_pairs(spark):
    """All 36 (status, event) pairs: 17 allowed, 19 refused."""
    statuses = [None, "active", "pending_renewal", "expired", "cancelled", "suspended"]
    values, subs = [], []
    for i, st in enumerate(statuses):
        for j, et in enumerate(C.EVENT_TYPES):
            sid = uuid_of(i * 10 + j)
            if st is not None:
                subs.append((sid, st))
            values.append(event(et, n=i * 10 + j, sub=sid))
    rows, _ = replay(spark, values, stored(spark, subs))
    applied = sum(r["outcome"] == "applied" for r in rows)
    assert applied == 17 and len(rows) == 36
    for r in rows:
        expect = C.TRANSITIONS.get((r["status_before"], r["event_type"]))
        assert (r["outcome"] == "applied") == (expect is not None)


def test_documented_sequence(spark):
    types = ["new_subscription", "renewal", "cancellation", "refund", "expiry", "extension"]
    rows, snap = replay(spark, [event(t, n=i, occurred_at=at(i)) for i, t in enumerate(types)])
    assert [r["outcome"] for r in rows] == ["applied", "applied", "applied", "applied", "rejected", "applied"]
    assert snap[0]["status"] == "active" and snap[0]["cancelled_at"] is None


def test_long_history_with_repeated_keys_and_copies(spark):
    """Thousands of events of one subscription, more than an array copied at each step could take."""
    kinds = ["new_subscription", "renewal", "cancellation", "extension"]
    values = [event(kinds[i % 4], n=i, occurred_at=at(0, second=i), idempotency_key=f"k-{i - i % 100 if i % 100 < 2 else i}")
              for i in range(6000)]
    rows, snap = replay(spark, values)
    outcomes = [r["outcome"] for r in rows]
    # Every hundredth event is a second new subscription, refused but for the first; so its key stays free.
    assert len(rows) == 6000 and outcomes[1] == "duplicate" and outcomes.count("duplicate") == 1
    assert outcomes[100:104] == ["rejected", "applied", "applied", "applied"]
    assert snap[0]["status"] == "active" and rows[-1]["amount_after"] == rows[0]["amount_after"]


def test_renewal_alone_makes_no_row(spark):
    rows, snap = replay(spark, [event("renewal")])
    assert rows[0]["outcome"] == "rejected" and snap == []


def test_same_key_is_duplicate_and_retry_after_rejection_applies(spark):
    vals = [event("new_subscription", n=1, occurred_at=at(0)),
            event("renewal", n=2, occurred_at=at(1, 9), idempotency_key="same"),
            event("renewal", n=3, occurred_at=at(1, 10), idempotency_key="same")]
    rows, _ = replay(spark, vals)
    assert [r["outcome"] for r in rows] == ["applied", "applied", "duplicate"]
    vals = [event("new_subscription", n=1, occurred_at=at(0)),
            event("cancellation", n=2, occurred_at=at(1)),
            event("renewal", n=3, occurred_at=at(2, 1), idempotency_key="r"),
            event("extension", n=4, occurred_at=at(2, 2)),
            event("renewal", n=5, occurred_at=at(2, 3), idempotency_key="r")]
    rows, snap = replay(spark, vals)
    assert [r["outcome"] for r in rows] == ["applied", "applied", "rejected", "applied", "applied"]


def test_suspended_start_and_unknown_status(spark):
    subs = stored(spark, [(uuid_of(1), "suspended"), (uuid_of(2), "Active")])
    vals = [event("renewal", n=1, sub=uuid_of(1), occurred_at=at(1)),
            event("cancellation", n=2, sub=uuid_of(1), occurred_at=at(2)),
            event("renewal", n=3, sub=uuid_of(2), occurred_at=at(1))]
    rows, snap = replay(spark, vals, subs)
    by = {(r["subscription_id"], r["seq"]): r["outcome"] for r in rows}
    assert by[(uuid_of(1), 1)] == "rejected" and by[(uuid_of(1), 2)] == "applied"
    assert by[(uuid_of(2), 1)] == "rejected"
    assert {s["id"]: s["status"] for s in snap} == {uuid_of(1): "cancelled", uuid_of(2): "Active"}


def python_fold(events, start):
    """Reference fold: per subscription in (occurred_at, event_id, position) order."""
    out = {}
    by_sub = {}
    for e in events:
        by_sub.setdefault(e["sub"], []).append(e)
    for sub, evs in by_sub.items():
        status, keys = start.get(sub), set()
        for e in sorted(evs, key=lambda e: (e["at"], e["id"], e["pos"])):
            if e["key"] in keys:
                out[e["pos"]] = "duplicate"
                continue
            after = C.TRANSITIONS.get((status, e["type"]))
            if after is None:
                out[e["pos"]] = "rejected"
            else:
                out[e["pos"]], status = "applied", after
                keys.add(e["key"])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_python_fold_and_ignores_order_and_repeats(spark, seed):
    rnd = random.Random(seed)
    start = {uuid_of(i): rnd.choice(["active", "expired", "cancelled", "suspended", "Active"]) for i in range(6)}
    evs, vals = [], []
    for n in range(120):
        sub = uuid_of(rnd.randrange(12))
        et = rnd.choice(C.EVENT_TYPES)
        when = at(rnd.randrange(5), rnd.randrange(3))
        key = f"k{rnd.randrange(40)}"
        vals.append(event(et, n=n, sub=sub, occurred_at=when, idempotency_key=key))
        evs.append({"sub": sub, "type": et, "at": when, "id": f"e-{n}", "pos": n, "key": key})
    expect = python_fold(evs, start)
    subs = stored(spark, list(start.items()))
    rows, snap = replay(spark, vals, subs)
    assert {r["offset"]: r["outcome"] for r in rows} == expect
    # Shuffled and repeated input gives the same outcomes and snapshot.
    order = list(range(len(vals)))
    rnd.shuffle(order)
    m = messages(spark, vals)
    shuffled = m.unionByName(m.filter(F.col("offset") % 3 == 0)).orderBy(F.rand(seed))
    g = L.replay_from_messages(shuffled, subs, keep_unmatched=True)
    again = {r["offset"]: r["outcome"] for r in L.replay_rows(g).collect()}
    assert again == expect
    assert sorted(map(tuple, L.snapshot(g).collect())) == sorted(map(tuple, snap))


def test_ledger_and_history_rows(spark):
    vals = [event("new_subscription", n=1, occurred_at=at(0)),
            event("refund", n=2, occurred_at=at(1), refund_amount="2.50"),
            event("cancellation", n=3, occurred_at=at(2), cancelled_by="cs_agent:9")]
    m = messages(spark, vals)
    applied = L.applied_rows(L.replay_from_messages(m, stored(spark, [])))
    ledger = {r["id"]: r for r in L.ledger(applied).collect()}
    assert str(ledger["e-1"]["amount_usd"]) == "9.99" and str(ledger["e-2"]["amount_usd"]) == "-2.50"
    assert ledger["e-2"]["status"] == "refunded" and ledger["e-3"]["amount_usd"] is None
    hist = sorted(L.lifecycle_log(applied).collect(), key=lambda r: r["id"])
    assert [h["id"] for h in hist] == [1, 2, 3]
    assert hist[0]["previous_status"] is None and hist[2]["performed_by"] == "cs_agent:9"
