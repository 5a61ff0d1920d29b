"""Replay in segments, and the jobs over archives, versions and merged accounts."""

import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from subcycle.operators import events as E
from subcycle.operators import lifecycle as L
from subcycle.operators.segments import replay_segments, snapshot_of
from subcycle.plans import archive, history, lifecycle
from subcycle.sources import schemas as S
from subcycle.sources.tables import read_table, read_version
from subcycle.sources.topics import topic_source

from helpers import CUST_1, event, messages, write_tables

UTC = timezone.utc
SHOWN = ["subscription_id", "seq", "event_id", "offset", "outcome", "status_before", "status_after"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def valid(found):
    return E.keep_after_dedup(E.wide(E.decode_validated(found), "valid"), "valid")


def test_segments_give_the_outcomes_of_the_whole_history(spark, sf_small):
    """Segments of three events cut nearly every history."""
    subscriptions = read_table(spark, sf_small, "subscriptions")
    got = replay_segments(valid(topic_source(spark, sf_small)), subscriptions, length=3)
    assert rows(got.select(SHOWN)) == rows(L.replay_rows(lifecycle.replay(spark, sf_small)).select(SHOWN))


def test_a_key_counts_in_later_segments_only_if_it_was_applied(spark):
    day = lambda n: f"2025-01-{n:02d}T00:00:00+00:00"
    found = messages(spark, [
        event("renewal", 1, occurred_at=day(1), idempotency_key="early"),  # rejected: nothing to renew yet
        event("new_subscription", 2, occurred_at=day(2)),
        event("renewal", 3, occurred_at=day(3), idempotency_key="early"),
        event("renewal", 4, occurred_at=day(4), idempotency_key="early"),
        event("expiry", 5, occurred_at=day(5)),
        event("renewal", 6, occurred_at=day(6), idempotency_key="early")])
    for length in (1, 2, 100):
        got = replay_segments(valid(found), length=length).orderBy("seq").collect()
        assert [r["outcome"] for r in got] == ["rejected", "applied", "applied", "duplicate", "applied", "duplicate"]
        assert got[-1]["status_after"] == "expired"


def test_snapshot_of_applied_events_equals_the_replayed_one(spark, sf_small):
    none = read_table(spark, sf_small, "subscriptions").limit(0)
    groups = L.replay_from_messages(topic_source(spark, sf_small), none)
    applied = L.replay_rows(groups).where("outcome = 'applied'")
    assert rows(snapshot_of(applied)) == rows(L.snapshot(groups).withColumn("customer_id", F.lower("customer_id")))


def test_archive_rebuild_names_what_differs(spark):
    at = lambda d: datetime(2025, 1, d, tzinfo=UTC)
    sub = lambda name, plan, end: (name, CUST_1, plan, "active", at(15), end, None, Decimal("9.99"), True, at(1), at(1))
    a, b, c, d = (x * 8 + "-aaaa-aaaa-aaaa-aaaaaaaaaaaa" for x in "abcd")
    found = messages(spark, [event("new_subscription", i, sub=s, occurred_at="2025-01-15T00:00:00+00:00")
                             for i, s in enumerate((a, b, c))])
    feb = datetime(2025, 2, 14, tzinfo=UTC)
    folder = write_tables(spark, tempfile.mkdtemp(prefix="archive-"), archived_messages=[tuple(r) for r in found.collect()] * 2,
                          subscriptions=[sub(a, "premium", feb), sub(b, "basic", at(20)), sub(d, "basic", feb)])
    assert rows(archive.archive_rebuild(spark, folder)) == [
        (a, "equal", [], "active", "active"), (b, "different", ["expires_at", "plan"], "active", "active"),
        (c, "only_rebuilt", [], "active", None), (d, "only_stored", [], None, "active")]


def test_earnings_are_spread_over_the_term(spark):
    t = lambda m, d: datetime(2025, m, d, tzinfo=UTC)
    charges = [(t(1, 16), Decimal("9.99"), t(1, 16), t(2, 15)),   # 16 of 30 days in January: 5.328
               (t(1, 31), Decimal("0.05"), t(1, 31), t(2, 2)),    # half of it: 2.5 cents, to the even 2
               (t(1, 31), Decimal("0.07"), t(1, 31), t(2, 2)),    # 3.5 cents, to the even 4
               (t(5, 3), Decimal("5.00"), t(5, 3), t(3, 1))]      # ends before it starts: earned at once
    got = archive.earnings_by_month(spark.createDataFrame(
        charges, "occurred_at timestamp, amount_usd decimal(10,2), term_start timestamp, term_end timestamp"))
    want = [(1, "10.11", "5.39", "4.72"), (2, "0.00", "4.72", "0.00"), (3, "0.00", "0.00", "0.00"),
            (4, "0.00", "0.00", "0.00"), (5, "5.00", "5.00", "0.00")]
    assert [tuple(r) for r in got.orderBy("month").collect()] == [(date(2025, m, 1), *map(Decimal, v)) for m, *v in want]


def test_versions_follow_each_other_and_end_as_the_snapshot(spark, sf_small):
    versions = history.subscription_versions(spark, sf_small)
    found = {}
    for r in versions.orderBy("subscription_id", "version").collect():
        found.setdefault(r["subscription_id"], []).append(r)
    for v in found.values():
        assert [r["version"] for r in v] == list(range(1, len(v) + 1))
        assert [r["valid_to"] for r in v] == [r["valid_from"] for r in v[1:]] + [None]
        assert [r["is_current"] for r in v] == [False] * (len(v) - 1) + [True]
        assert all(a[2:9] != b[2:9] for a, b in zip(v, v[1:]))
    snapshot = lifecycle.subscription_snapshot(spark, sf_small)
    assert rows(versions.where("is_current").select("subscription_id", *history.VERSIONED)) == rows(
        snapshot.select("id", *history.VERSIONED))
    cohorts = history.subscription_churn_cohorts(spark, sf_small).agg(F.sum("subscriptions")).first()[0]
    assert cohorts == len(found)


def test_accounts_of_one_mailbox_are_merged_once(spark):
    at = lambda d: datetime(2025, 1, d, tzinfo=UTC)
    person = lambda name, email, d: (name, email, None, "IN", at(d), at(d))  # made-up people
    people = [person("a", "x@example.org", 2), person("b", " X@example.org", 1), person("c", "x@EXAMPLE.org ", 1),
              person("d", "nobody", 1), person("e", "nobody", 1), person("f", "y@example.org", 1)]
    subs = [(str(i), c, "basic", "active", at(1), at(9), None, Decimal("4.99"), True, at(1), at(1)) for i, c in enumerate("aacbz")]
    folder = write_tables(spark, tempfile.mkdtemp(prefix="accounts-"), customers=people, subscriptions=subs)
    out = tempfile.mkdtemp(prefix="merged-")
    got = history.customer_merge(spark, folder, out)
    assert rows(got) == [("a", "b", "x@example.org", 2, 0, 0), ("c", "b", "x@example.org", 1, 0, 0)]
    left = read_version(spark, out, "customers", S.CUSTOMERS)
    assert sorted(r["id"] for r in left.collect()) == ["b", "d", "e", "f"]
    assert history.merged_accounts(left).count() == 0
    moved = read_version(spark, out, "subscriptions", S.SUBSCRIPTIONS)
    assert [r["customer_id"] for r in moved.orderBy("id").collect()] == ["b", "b", "b", "b", "z"]
