"""Lifecycle replay: fold each subscription's valid events through the 17 allowed transitions.

Plan: valid events (narrow wide rows) are flagged against the prior ledger's keys, then grouped by
subscription id (the one shuffle of the replay). Inside each group the rows are deduplicated by position,
sorted by (occurred_at, event_id, topic, partition, offset) and folded with `aggregate`, so the state
machine runs in the JVM. The fold's state is the status, the amount and the keys of applied events;
the final snapshot is read off the same row with `filter` and `try_element_at`, with no second shuffle.

Whether an event applies depends on which earlier ones applied, so the order cannot be replaced by
window functions; one subscription's history must fit in a task's memory (it grows by a few events per
billing cycle).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import constants as C
from ..functions import jsonv as J
from ..functions import keys as K
from ..functions import model as M
from . import events as E

NONE = "~"
ORDER = ("occurred_at", "event_id", "topic", "partition", "offset")
CARRIED = tuple(n for n, _ in M.wide_columns() if n not in ("event_id", "occurred_at"))
SNAPSHOT_COLUMNS = ("id", "customer_id", "plan", "status", "started_at", "expires_at", "cancelled_at",
                    "amount_usd", "auto_renew", "created_at", "updated_at")


def transition_map() -> Column:
    """'<status before>|<event type>' -> status after, for the 17 allowed transitions."""
    return F.create_map(*[F.lit(x) for (before, etype), after in C.TRANSITIONS.items()
                          for x in (f"{before or NONE}|{etype}", after)])


def resolve_transition(status: Column, event_type: Column) -> tuple[Column, Column, Column]:
    """(is_valid, new_status, reason) of one step; a status outside the five allows nothing."""
    after = F.try_element_at(transition_map(), F.concat(F.coalesce(status, F.lit(NONE)), F.lit("|"), event_type))
    reason = F.when(after.isNull(), F.concat(F.lit("transition not allowed: "),
                                              F.coalesce(status, F.lit("none")), F.lit(" -> "), event_type))
    return after.isNotNull(), after, reason


def valid_events(decoded: DataFrame) -> DataFrame:
    """Wide rows with their `valid` flag; the replay collects only valid ones and drops copies.

    No filter is applied here: a filter on `valid` would be pushed under the parse and repeat it.
    """
    return E.wide(decoded, "valid")


def flag_ledger(events: DataFrame, transactions: DataFrame | None) -> DataFrame:
    """Add `in_ledger`: the event's key equals a non-NULL key already in the prior ledger."""
    if transactions is None:
        return events.withColumn("in_ledger", F.lit(False))
    keys = (transactions.select(F.col("idempotency_key").alias("_lk")).filter(F.col("_lk").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    joined = events.join(keys, events["idempotency_key"] == keys["_lk"], "left")
    return joined.withColumn("in_ledger", F.coalesce(F.col("_hit"), F.lit(False))).drop("_lk", "_hit")


def event_fields(carry: tuple[str, ...] = ()) -> list[str]:
    return [*ORDER, *[c for c in CARRIED if c not in ORDER and c != "subscription_id"], "key", "timestamp", "in_ledger", *carry]


def event_struct(carry: tuple[str, ...] = ()) -> Column:
    return F.struct(*event_fields(carry))


def held_fields(groups: DataFrame) -> list[str]:
    """The columns that replay groups keep of each event."""
    return groups.schema["z"].dataType.elementType["e"].dataType.names


# The fold's state is small: a code for the status (its place in C.STATUSES, - for none, ? for any other), how many
# events were seen, which one set the amount, and the applied keys that occur again. Each event adds a short token
# to one text (outcome, status code, event that set the amount), since an array would be copied whole at each step.
FOLD = """
aggregate(evs,
  named_struct('c', START, 'n', 0, 'p', -1, 'keys', cast(array() as array<string>), 'outs', ''),
  (acc, e) -> case
    when e.in_ledger or (e.idempotency_key is not null and array_contains(acc.keys, e.idempotency_key)) then
      named_struct('c', acc.c, 'n', acc.n + 1, 'p', acc.p, 'keys', acc.keys, 'outs', concat(acc.outs, 'd', acc.c, acc.p, ','))
    when try_element_at(STEPS, concat(acc.c, e.event_type)) is null then
      named_struct('c', acc.c, 'n', acc.n + 1, 'p', acc.p, 'keys', acc.keys, 'outs', concat(acc.outs, 'r', acc.c, acc.p, ','))
    else
      named_struct('c', try_element_at(STEPS, concat(acc.c, e.event_type)), 'n', acc.n + 1,
        'p', if(e.event_type in ('new_subscription', 'renewal'), acc.n, acc.p),
        'keys', if(array_contains(again, e.idempotency_key), concat(acc.keys, array(e.idempotency_key)), acc.keys),
        'outs', concat(acc.outs, 'a', try_element_at(STEPS, concat(acc.c, e.event_type)),
                       if(e.event_type in ('new_subscription', 'renewal'), acc.n, acc.p), ','))
  end,
  acc -> split(acc.outs, ','))
"""
OUTCOMES = """
transform(evs, (e, i) -> named_struct('e', e, 'o', named_struct(
  'outcome', case left(tokens[i], 1) when 'a' then 'applied' when 'd' then 'duplicate' else 'rejected' end,
  'status_before', if(i = 0, s_status, coalesce(try_element_at(NAMES, substr(get(tokens, i - 1), 2, 1)), s_status)),
  'status_after', coalesce(try_element_at(NAMES, substr(tokens[i], 2, 1)), s_status),
  'amount_after', if(substr(tokens[i], 3) = '-1', s_amount_usd, get(evs, cast(substr(tokens[i], 3) as int)).amount_usd))))
"""


def _sql_map(pairs: dict[str, str]) -> str:
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in pairs.items()) + ")"


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, computed once; Spark may compute a column at each use."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


CODES = {None: "-"} | {s: str(i) for i, s in enumerate(C.STATUSES)}
NAMES = _sql_map({c: s for s, c in CODES.items() if s})
REPEATED_KEYS = (("again", "array_distinct(filter(keys, (k, i) -> k = get(keys, i - 1)))"),
                 ("keys", "sort_array(filter(transform(evs, e -> e.idempotency_key), k -> k is not null))"))


def _code(status: str) -> str:
    """SQL for the code of the status in a column."""
    return f"if({status} is null, '-', coalesce(try_element_at({_sql_map({s: c for s, c in CODES.items() if s})}, {status}), '?'))"


def _fold_from(code: str) -> str:
    steps = _sql_map({CODES[before] + etype: CODES[after] for (before, etype), after in C.TRANSITIONS.items()})
    return FOLD.replace("STEPS", steps).replace("START", code)


def ends_by_start(events: str) -> Column:
    """For each status code that a run of ordered events may start from, the code that it ends with."""
    starts = ", ".join(f"'{c}'" for c in (*CODES.values(), "?"))
    body = f"transform(array({starts}), st -> substr(element_at({_fold_from('st')}, -2), 2, 1))"
    for name, value in (*REPEATED_KEYS, ("evs", events)):
        body = _let(name, value, body)
    return F.expr(body)


def chain_statuses(chain: str, begin: str) -> Column:
    """The status after each run of `chain` (structs with `_ends`, see `ends_by_start`), starting from `begin`."""
    after = f"element_at(run._ends, locate(acc.c, '{''.join(CODES.values())}?'))"
    codes = (f"aggregate({chain}, named_struct('c', {_code(begin)}, 'outs', ''), (acc, run) -> "
             f"named_struct('c', {after}, 'outs', concat(acc.outs, {after}, ',')), acc -> split(acc.outs, ','))")
    return F.expr(f"transform(filter({codes}, c -> c <> ''), c -> coalesce(try_element_at({NAMES}, c), {begin}))")


ONCE = (("evs", "filter(sorted, (e, i) -> i = 0 or not (e <=> get(sorted, i - 1)))"), ("sorted", "sort_array(_evs)"))


def outcomes() -> Column:
    """The events `_evs` in order, without copies, each with its outcome, starting from the stored row."""
    body = OUTCOMES.replace("NAMES", NAMES)
    for name, value in (("tokens", _fold_from(_code("s_status"))), *REPEATED_KEYS, *ONCE):
        body = _let(name, value, body)
    return F.expr(body)


def replay_groups(events: DataFrame, subscriptions: DataFrame, keep_unmatched: bool = False,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per subscription: stored row (`s_*`), sorted events `z` with outcomes, and the new snapshot.

    `events` are wide rows with `valid` and `in_ledger`; `keep_unmatched` also keeps stored rows with no
    events, and `carry` names extra event columns to keep (such as the raw value for dead letters).
    """
    valid = F.col("valid") if "valid" in events.columns else F.lit(True)
    grouped = (events.groupBy(F.when(valid, F.col("subscription_id")).alias("subscription_id"))
               .agg(F.collect_list(F.when(valid, event_struct(carry))).alias("_evs")))
    stored = subscriptions.select(*[F.col(c).alias("s_" + c) for c in SNAPSHOT_COLUMNS])
    how = "full_outer" if keep_unmatched else "left"
    j = grouped.join(stored, grouped["subscription_id"] == stored["s_id"], how)
    j = j.withColumn("subscription_id", F.coalesce(F.col("subscription_id"), F.col("s_id")))
    j = j.withColumn("_evs", F.coalesce("_evs", F.array().cast(grouped.schema["_evs"].dataType)))
    j = j.withColumn("z", outcomes()).drop("_evs")
    return with_snapshot(j)


def replay_more(groups: DataFrame, events: DataFrame, carry: tuple[str, ...] = (), known: DataFrame | None = None) -> DataFrame:
    """`groups` (`subscription_id`, `s_*` and `z`, see `replay_groups`) with further valid events, which may be late.

    A subscription with new events is replayed over all it has, the others stay as they are. The groups are moved once, by
    subscription, and come out dealt by it. Of each event they go on keeping the columns that they have; others, also of
    `carry`, can be put back by `complete`. `known` holds the new events' keys that are in the ledger, as `subscription_id` and
    packed `key` (see `keys.packed`); without it the events have `in_ledger`.
    """
    if known is not None:
        events = events.withColumn("in_ledger", F.lit(False))
    new = events.groupBy("subscription_id").agg(F.collect_list(F.struct(*held_fields(groups))).alias("_new"))
    if known is not None:
        keys = known.groupBy("subscription_id").agg(F.collect_set("key").alias("_keys"))
        in_ledger = lambda e: F.coalesce(F.array_contains("_keys", K.packed(e["idempotency_key"])), F.lit(False))
        flagged = F.when(F.col("_keys").isNull(), F.col("_new")).otherwise(F.transform("_new", lambda e: e.withField("in_ledger", in_ledger(e))))
        new = new.join(keys, "subscription_id", "left").select("subscription_id", flagged.alias("_new"))
    held = F.coalesce(F.col("z.e"), F.array().cast(new.schema["_new"].dataType))
    j = groups.join(new, "subscription_id", "full_outer").withColumn("_evs", F.concat(held, "_new"))
    return j.withColumn("z", F.when(F.col("_new").isNull(), F.col("z")).otherwise(outcomes())).select(groups.columns)


def complete(groups: DataFrame, events: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """`groups` that keep only some columns of their events, with all of them (see `event_struct`), taken from `events`.

    `events` are all that were replayed, copies included. Both sides are sorted by the kept columns and have each event
    once, so they match by place.
    """
    kept = [c for c in held_fields(groups) if c != "in_ledger"]
    wanted = [c for c in event_fields(carry) if c != "in_ledger"]
    whole = events.groupBy("subscription_id").agg(F.collect_list(F.struct(*kept, *[c for c in wanted if c not in kept])).alias("_evs"))
    j = groups.join(whole, "subscription_id", "left")
    j = j.withColumn("_evs", F.coalesce("_evs", F.array().cast(whole.schema["_evs"].dataType)))
    once = "evs"
    for name, value in ONCE:
        once = _let(name, value, once)

    def filled(x: Column, event: Column) -> Column:
        return F.struct(F.struct(*[event[c].alias(c) for c in wanted], x["e"]["in_ledger"].alias("in_ledger")).alias("e"), x["o"].alias("o"))

    return j.withColumn("z", F.zip_with("z", F.expr(once), filled)).drop("_evs")


def _last(arr: Column, types: tuple[str, ...] | None = None, exclude: tuple[str, ...] = ()) -> Column:
    def keep(x):
        cond = x["o"]["outcome"] == "applied"
        if types:
            cond = cond & x["e"]["event_type"].isin(*types)
        if exclude:
            cond = cond & ~x["e"]["event_type"].isin(*exclude)
        return cond
    return F.try_element_at(F.filter(arr, keep), F.lit(-1))


def with_snapshot(j: DataFrame) -> DataFrame:
    """Replay groups with the subscription's row after its events, whether it has one, and how many events applied."""
    z = F.col("z")
    last = _last(z)
    new = _last(z, ("new_subscription",))
    priced = _last(z, ("new_subscription", "renewal"))
    dated = _last(z, ("new_subscription", "renewal", "extension"))
    cancel = _last(z, ("cancellation", "new_subscription", "extension"))
    touched = _last(z, exclude=("refund",))
    has_new = new.isNotNull()
    snap = {
        "id": F.col("subscription_id"),
        "customer_id": F.when(has_new, new["e"]["customer_id"]).otherwise(F.col("s_customer_id")),
        "plan": F.when(priced.isNotNull(), priced["e"]["plan"]).otherwise(F.col("s_plan")),
        "status": F.when(last.isNotNull(), last["o"]["status_after"]).otherwise(F.col("s_status")),
        "started_at": F.when(has_new, new["e"]["occurred_at"]).otherwise(F.col("s_started_at")),
        "expires_at": F.when(dated.isNotNull(),
                             F.when(dated["e"]["event_type"] == "new_subscription", dated["e"]["expires_at"])
                             .otherwise(dated["e"]["new_expiry"])).otherwise(F.col("s_expires_at")),
        "cancelled_at": F.when(cancel.isNotNull(),
                               F.when(cancel["e"]["event_type"] == "cancellation", cancel["e"]["occurred_at"]))
                        .otherwise(F.col("s_cancelled_at")),
        "amount_usd": F.when(priced.isNotNull(), priced["e"]["amount_usd"]).otherwise(F.col("s_amount_usd")),
        "auto_renew": F.when(has_new, new["e"]["auto_renew"]).otherwise(F.col("s_auto_renew")),
        "created_at": F.when(has_new, new["e"]["occurred_at"]).otherwise(F.col("s_created_at")),
        "updated_at": F.when(touched.isNotNull(), touched["e"]["occurred_at"]).otherwise(F.col("s_updated_at")),
    }
    j = j.withColumn("snapshot", F.struct(*[v.alias(k) for k, v in snap.items()]))
    exists = F.col("s_id").isNotNull() | has_new
    return j.withColumn("has_row", exists).withColumn(
        "applied_count", F.size(F.filter(z, lambda x: x["o"]["outcome"] == "applied")))


# ---------------------------------------------------------------- views of the replay

def replay_rows(groups: DataFrame) -> DataFrame:
    """One row per distinct valid position: seq, outcome, statuses around it, and the whole event."""
    r = groups.select("subscription_id", F.posexplode("z").alias("pos", "x"))
    return r.select("subscription_id", (F.col("pos") + 1).cast("bigint").alias("seq"),
                    "x.e.*", "x.o.*")


def applied_rows(groups: DataFrame) -> DataFrame:
    """Applied events with `id` numbering them from 1 per subscription in seq order."""
    applied = F.filter(F.col("z"), lambda x: x["o"]["outcome"] == "applied")
    r = groups.select("subscription_id", F.posexplode(applied).alias("pos", "x"))
    return r.select("subscription_id", (F.col("pos") + 1).cast("bigint").alias("id"), "x.e.*", "x.o.*")


def snapshot(groups: DataFrame) -> DataFrame:
    return groups.filter("has_row").select("snapshot.*")


def ledger(applied: DataFrame) -> DataFrame:
    """One transactions row per applied event: charges positive, refunds negative, with Kafka lineage."""
    amount = (F.when(F.col("event_type").isin("new_subscription", "renewal"), F.col("amount_usd"))
              .when(F.col("event_type") == "refund", -F.col("refund_amount")))
    meta = F.to_json(F.struct(
        F.col("event_version"), F.col("plan"), F.col("renewal_attempt"), F.col("source"), F.col("reason"),
        F.col("transaction_id"), F.col("extended_by_days")))
    return applied.select(
        F.col("event_id").alias("id"), F.col("subscription_id"), F.lower("customer_id").alias("customer_id"),
        "event_type",
        F.when(F.col("event_type") == "refund", F.lit("refunded")).otherwise(F.lit("success")).alias("status"),
        amount.cast("decimal(10,2)").alias("amount_usd"), "idempotency_key",
        F.col("offset").alias("kafka_offset"), F.col("partition").alias("kafka_partition"),
        F.col("topic").alias("kafka_topic"), F.col("occurred_at").alias("processed_at"),
        meta.alias("metadata"))


def actor(event_type: Column) -> Column:
    return (F.when(event_type == "cancellation", F.col("cancelled_by"))
            .when(event_type == "refund", F.col("initiated_by"))
            .when(event_type == "extension", F.col("extended_by"))
            .otherwise(F.lit("system")))


def event_payload(event_type: Column) -> Column:
    """JSON text of the event's own fields (money and times as text), plus its event id."""
    expr = None
    for t, fields in M.PAYLOADS.items():
        parts = [F.col("event_id")]
        for f in fields:
            c = F.col(f.name)
            if f.kind == "money":
                c = c.cast("string")
            elif f.kind == "time":
                c = J.iso_text(c)
            parts.append(c.alias(f.name))
        js = F.to_json(F.struct(*parts))
        expr = F.when(event_type == t, js) if expr is None else expr.when(event_type == t, js)
    return expr


def lifecycle_log(applied: DataFrame) -> DataFrame:
    et = F.col("event_type")
    return applied.select(
        "subscription_id", "id", F.lower("customer_id").alias("customer_id"), "event_type",
        F.col("status_before").alias("previous_status"), F.col("status_after").alias("new_status"),
        actor(et).alias("performed_by"), F.lit(None).cast("string").alias("notes"),
        event_payload(et).alias("event_payload"), F.col("occurred_at").alias("created_at"))


# ---------------------------------------------------------------- whole-input helpers

def replay_from_messages(messages: DataFrame, subscriptions: DataFrame, transactions: DataFrame | None = None,
                         as_of: datetime | None = None, keep_unmatched: bool = False,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """Replay groups straight from event-topic messages (decode, validate, flag, group, fold)."""
    dv = E.decode_validated(messages, as_of)
    ev = flag_ledger(E.wide(dv, "valid", *carry), transactions)
    return replay_groups(ev, subscriptions, keep_unmatched, carry)
