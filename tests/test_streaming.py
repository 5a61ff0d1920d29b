"""Streams over made-up messages: restarts, late events, keys sent again, and windows that change after they were emitted."""

import json
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest
from helpers import SUB_A, event, messages, write_tables

from subcycle.operators import lifecycle as L
from subcycle.plans import lifecycle
from subcycle.sources.topics import stream_source
from subcycle.streaming import windows
from subcycle.streaming.buckets import Buckets
from subcycle.streaming.ingest import _outcomes, ingest_stream_from_folder
from subcycle.streaming.operators import LIFECYCLE_OUTPUT, StreamDedup, _judge, lifecycle_stream, read_sink, run_to_folder

T0 = datetime(2025, 1, 20, tzinfo=timezone.utc)
SUB_B = "bbbbbbbb-bbbb-bbbb-bbbb-bbbbbbbbbbbb"
TABLES = ("subscriptions", "transactions", "lifecycle_events", "dlq_events")


def at(day, hour=10):
    return f"2025-01-{day:02d}T{hour}:00:00+00:00"


# In the second batch, a cancellation from before the renewal of the first arrives late, so that the renewal is refused.
BATCHES = [
    [event("new_subscription", 1, occurred_at=at(1)), event("renewal", 2, occurred_at=at(10)), b"no event",
     event("new_subscription", 3, SUB_B, at(2))],
    [event("cancellation", 4, occurred_at=at(5)), event("renewal", 2, occurred_at=at(10)), b"no event either"],
    [event("expiry", 5, SUB_B, at(12)), event("refund", 6, SUB_B, at(13), refund_amount="0")],
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """The tables, with the messages of all batches: each batch's follow after 10 minutes, and one is sent twice."""
    folder = str(tmp_path_factory.mktemp("stream"))
    rows, offset = [], 0
    for i, batch in enumerate(BATCHES):
        found = messages(spark, batch).collect()
        rows.append([(r.topic, r.key, r.value, 0, offset + r.offset, T0 + timedelta(minutes=10 * i)) for r in found])
        offset += len(found)
    rows[2].append(rows[0][2])
    return write_tables(spark, folder, messages=[r for batch in rows for r in batch]), rows


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def ingested(spark, base, tmp_path_factory):
    """The stream's job after each batch was taken in by a new start, with the windows emitted after each."""
    folder, batches = base
    work = str(tmp_path_factory.mktemp("work"))
    emitted = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp") \
            .write.parquet(f"{work}/incoming/{i}")
        job = ingest_stream_from_folder(spark, f"{work}/incoming/*", folder, f"{work}/ingest", buckets=4)
        emitted.append(windows.emit_windows(spark, job.root, "5 minutes").collect())
    return job, emitted


def test_stream_ends_with_the_outcomes_and_tables_of_one_batch(spark, base, ingested, tmp_path):
    job, _ = ingested
    outcomes = lifecycle.ingest_batch(spark, base[0], str(tmp_path))
    assert rows_of(job.outcomes()) == rows_of(outcomes)
    assert {(r["event_id"], r["outcome"]) for r in outcomes.where("event_id in ('e-2', 'e-4')").collect()} == {("e-2", "rejected"), ("e-4", "applied")}
    job.publish()
    for name in TABLES:
        schema = lifecycle.S.TABLES[name]
        ours, theirs = (lifecycle.read_version(spark, root, name, schema) for root in (f"{job.root}/tables", str(tmp_path)))
        assert rows_of(ours) == rows_of(theirs) != [], name


def test_a_batch_writes_only_the_buckets_it_touches(ingested):
    histories = ingested[0].histories
    last, before = histories.folders(), histories.folders("000000000003")
    changed = {b for b in last if last[b] != before.get(b)}
    assert changed == set(histories.touched(histories.read().where(f"subscription_id = '{SUB_B}'")))


def test_new_events_move_the_histories_once(spark, base, ingested):
    histories = ingested[0].histories
    last = spark.createDataFrame(base[1][2], lifecycle.S.MESSAGE)
    new = L.flag_ledger(lifecycle.valid_events(lifecycle.received(last)), None)
    after = L.replay_more(histories.read("000000000003"), new, carry=("value",))
    assert after._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # the histories and the new events
    assert rows_of(after) == rows_of(histories.read())


def test_histories_keep_only_what_a_replay_needs(base, ingested):
    job, _ = ingested
    assert {"key", "value", "customer_id", "plan", "new_expiry"}.isdisjoint(L.held_fields(job.histories.read()))
    sent = {(r[4], r[2]) for rows in base[1] for r in rows}
    found = {(r["offset"], bytes(r["value"])) for r in job.result().rows.collect()}
    assert len(found) == 6 and found < sent


def test_keys_of_the_ledger_are_duplicates_in_the_stream(spark, tmp_path):
    """The ledger and its keys are made up: one is a SHA-256, one a plain text, and they stand under another subscription."""
    digest = "0123456789abcdef" * 4
    sent = messages(spark, [event("new_subscription", 1, idempotency_key=digest), event("new_subscription", 2), event("renewal", 3),
                            event("new_subscription", 4, SUB_B, idempotency_key=digest.upper())]).collect()
    ledger = [(k, SUB_B, None, "renewal", "success", None, k, None, None, None, T0, "{}") for k in (digest, "k-3", None)]
    folder = write_tables(spark, str(tmp_path / "base"), messages=[tuple(r) for r in sent], transactions=ledger)
    job = ingest_stream_from_folder(spark, f"{folder}/messages.parquet", folder, str(tmp_path / "ingest"), buckets=2)
    assert {r["event_id"]: r["outcome"] for r in job.outcomes().collect()} == {"e-1": "duplicate", "e-2": "applied", "e-3": "duplicate", "e-4": "applied"}


def test_window_counts_read_only_times_and_outcomes(ingested):
    plan = _outcomes(ingested[0].histories.read())._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ReadSchema: struct<z:array<struct<e:struct<timestamp:timestamp>,o:struct<outcome:string>>>>" in plan


def test_a_batch_run_again_changes_nothing(spark, base, ingested):
    job, _ = ingested
    outcomes, counts = rows_of(job.outcomes()), rows_of(windows.window_counts(spark, job.root))
    job.process(spark.createDataFrame(base[1][2], lifecycle.S.MESSAGE), 2)
    assert rows_of(job.outcomes()) == outcomes
    assert rows_of(windows.window_counts(spark, job.root)) == counts


def test_windows_are_emitted_once_and_corrected_later(spark, ingested):
    job, emitted = ingested
    counts = {r["window_start"]: tuple(r[c] for c in windows.COUNTS) for r in windows.window_counts(spark, job.root).collect()}
    first, second, third = sorted(counts)
    assert counts == {first: (2, 0, 1, 1, 4), second: (1, 0, 1, 1, 3), third: (1, 0, 0, 1, 2)}
    starts = [r["window_start"] for r in emitted[-1]]
    assert len(starts) == len(set(starts)) and first in starts and third not in starts
    assert {r["window_start"] for r in windows.corrections(spark, job.root).collect()} >= {third}


def test_a_key_sent_again_after_months_is_dropped_after_a_restart(spark, tmp_path):
    for i, sent in enumerate(([event("renewal", 1), event("renewal", 2), event("renewal", 1)],
                              [event("renewal", 2, occurred_at="2025-03-15T10:00:00+00:00"), event("renewal", 3)])):
        messages(spark, sent).write.parquet(f"{tmp_path}/in/{i}")
        kept = StreamDedup(spark, f"{tmp_path}/dedup", buckets=4).run(stream_source(spark, f"{tmp_path}/in/*"))
    assert sorted((r["idempotency_key"], r["occurred_at"].month) for r in kept.collect()) == [("k-1", 1), ("k-2", 1), ("k-3", 1)]


def test_buckets_of_many_folders_are_written_anew(spark, tmp_path):
    table = Buckets(spark, str(tmp_path), "keys", ["k"], "k int, v string", 2)
    for i in range(18):
        table.add_new(spark.createDataFrame([(i, "new"), (0, "again"), (i + 1, "next")], "k int, v string"), f"{i:03d}")
    assert max(map(len, table.folders().values())) <= 17
    assert sorted(map(tuple, table.read().collect())) == [(0, "again"), *((i, "next") for i in range(1, 19))]


def test_low_latency_outcomes_survive_a_restart(spark, base, tmp_path):
    stored = spark.createDataFrame([], lifecycle.S.SUBSCRIPTIONS)
    for i, rows in enumerate(base[1]):
        spark.createDataFrame(rows, lifecycle.S.MESSAGE).write.parquet(f"{tmp_path}/in/{i}")
        run_to_folder(lifecycle_stream(stream_source(spark, f"{tmp_path}/in/*"), stored), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = read_sink(spark, f"{tmp_path}/out", LIFECYCLE_OUTPUT).orderBy("offset").collect()
    assert [(r["event_id"], r["outcome"], r["status_after"]) for r in found] == [
        ("e-1", "applied", "active"), ("e-2", "applied", "active"), ("e-3", "applied", "active"), ("e-4", "late", "active"),
        ("e-2", "duplicate", "active"), ("e-5", "applied", "expired")]


def test_a_subscription_is_judged_from_its_rows_and_one_state_value():
    """The events are made up. No call to the state store is made for any of them."""
    sent = [("e3", "renewal", 30, "k1"), ("e1", "new_subscription", 10, "k1"), ("e2", "renewal", 20, None), ("e4", "refund", 5, "k4")]
    rows = [json.dumps({"topic": "t", "partition": 0, "offset": i, "event_id": e, "event_type": kind, "occurred_at": when} | ({"idempotency_key": k} if k else {}))
            for i, (e, kind, when, k) in enumerate(sent)]
    state = SimpleNamespace(exists=False)

    def keep(value):
        state.exists, state.get = True, value

    state.update = keep
    judged = [json.loads(e) for part in (rows[:3], rows[3:]) for frame in _judge(("s",), iter([pd.DataFrame({"event": part})]), state) for e in frame["event"]]
    assert [(e["event_id"], e["outcome"], e["status_before"], e["status_after"]) for e in judged] == [
        ("e1", "applied", None, "active"), ("e2", "applied", "active", "active"), ("e3", "duplicate", "active", "active"), ("e4", "late", "active", "active")]
    assert state.get == ("active", 20, ["k1"])
