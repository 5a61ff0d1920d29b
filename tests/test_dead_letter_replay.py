"""Retrying dead letters: what applies now changes all tables together, and a second run changes nothing."""

import json
from datetime import datetime, timezone
from decimal import Decimal

from subcycle.plans import lifecycle
from subcycle.sources import schemas as S
from subcycle.sources.tables import read_version
from helpers import CUST_1, SUB_A, event, write_tables

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)
CHANGED = ("subscriptions", "transactions", "lifecycle_events", "dlq_events")


def dead_letter(n, payload, resolved=False):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return n, "sub.renewal", text, "invalid: made up for the test", 1, resolved, DAY


def test_retried_events_change_all_tables_once(spark, tmp_path):
    other = SUB_A.replace("a", "b")
    subscriptions = [(i, CUST_1, "premium", "active", DAY, DAY, None, Decimal("9.99"), True, DAY, DAY) for i in (SUB_A, other)]
    ledger = [("e-2", SUB_A, CUST_1, "renewal", "success", Decimal("9.99"), "k-2", 5, 0, "sub.renewal", DAY, "{}")]
    history = [(1, SUB_A, CUST_1, "renewal", "active", "active", "system", None, "{}", DAY)]
    letters = [dead_letter(1, event("renewal", 1)), dead_letter(2, event("renewal", 2)), dead_letter(3, "{broken"),
               dead_letter(4, event("new_subscription", 4)), dead_letter(5, event("renewal", 5), resolved=True)]
    base = write_tables(spark, str(tmp_path / "before"), subscriptions=subscriptions, transactions=ledger,
                        lifecycle_events=history, dlq_events=letters)
    out = str(tmp_path / "out")
    report = {r["id"]: r for r in lifecycle.dlq_replay(spark, base, out_dir=out).collect()}
    assert {i: (r["outcome"], r["resolved"], r["retry_count"]) for i, r in report.items()} == {
        1: ("applied", True, 1), 2: ("duplicate", True, 1), 3: ("invalid", False, 2), 4: ("rejected", False, 2)}

    after = {name: read_version(spark, out, name, S.TABLES[name]).collect() for name in CHANGED}
    expiry = {r["id"]: r["expires_at"].date().isoformat() for r in after["subscriptions"]}
    assert expiry == {SUB_A: "2025-02-14", other: "2025-01-01"}
    assert sorted(r["id"] for r in after["transactions"]) == ["e-1", "e-2"]
    assert len(after["lifecycle_events"]) == 2
    assert {r["id"]: r["resolved"] for r in after["dlq_events"]} == {1: True, 2: True, 3: False, 4: False, 5: True}

    again = write_tables(spark, str(tmp_path / "after"), **after)
    assert {r["id"] for r in lifecycle.dlq_replay(spark, again, out_dir=str(tmp_path / "again")).collect()} == {3, 4}
    for name in CHANGED[:3]:
        assert sorted(read_version(spark, str(tmp_path / "again"), name, S.TABLES[name]).collect(), key=str) == sorted(after[name], key=str)
