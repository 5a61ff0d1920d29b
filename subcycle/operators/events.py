"""Decoding and validating event messages in one narrow pass.

`parse` reads each value once into a Variant and lifts every known key out of it in one cast to a struct
of variants. Per field it then materialises the JSON type tag, the string value and the typed value in
small layered projections, so decoding, defaults and every validator are cheap column expressions and
the stage stays inside whole-stage code generation. Nothing here shuffles; queries that count positions
deduplicate the narrow result on (topic, partition, offset) afterwards, which moves a few columns
instead of the raw bytes (copies of a position are identical rows).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import constants as C
from ..functions import jsonv as J
from ..functions import keys as K
from ..functions import model as M

POSITION = ("topic", "partition", "offset")
NAMES = M.ENVELOPE_NAMES + tuple(n for n, _ in M.payload_columns())
KIND = {**{f.name: f.kind for f in M.ENVELOPE}, **dict(M.payload_columns())}


def parse(messages: DataFrame) -> DataFrame:
    """Add the parsed value: `_v` (object or NULL), `_keys`, `_etype` and per-field `_t_*`, `_s_*`, `_c_*`.

    `_t_<f>` is the JSON type tag, `_s_<f>` the string value and `_c_<f>` the value converted to the
    field's kind (time, money, int, bool); `_f.<f>` is the raw variant.
    """
    df = messages.withColumn("_text", J.utf8_text(F.col("value")))
    v, keys = J.parse_object(F.col("_text"))
    df = df.withColumn("_v", v).withColumn("_keys", keys)
    df = df.withColumn("_f", F.when(F.col("_v").isNotNull(), J.get_all(F.col("_v"), NAMES)))
    df = df.select("*", *[J.jtype(F.col("_f")[n]).alias(f"_t_{n}") for n in NAMES])
    df = df.select("*", *[F.when(F.col(f"_t_{n}") == "STRING", F.try_variant_get(F.col("_f")[n], "$", "string"))
                          .alias(f"_s_{n}") for n in NAMES])
    converted = []
    for n in NAMES:
        kind = KIND[n]
        val = value(n)
        if kind == "time":
            converted.append(val.as_time().alias(f"_c_{n}"))
        elif kind == "money":
            converted.append(val.money_value().alias(f"_c_{n}"))
        elif kind == "int":
            converted.append(val.as_int().alias(f"_c_{n}"))
        elif kind == "bool":
            converted.append(val.as_bool().alias(f"_c_{n}"))
    df = df.select("*", *converted)
    return df.withColumn("_etype", F.col("_s_event_type"))


def value(name: str) -> J.Value:
    """The parsed JSON field `name` of a frame made by `parse`."""
    return J.Value(F.col("_f")[name], F.col(f"_t_{name}"), F.col(f"_s_{name}"))


def conv(name: str) -> Column:
    return F.col(f"_c_{name}")


def known_type(etype: Column | None = None) -> Column:
    etype = F.col("_etype") if etype is None else etype
    return F.coalesce(etype.isin(*C.EVENT_TYPES), F.lit(False))


def distinct_positions(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(list(POSITION))


# ---------------------------------------------------------------- decoding

def _typed(name: str) -> Column:
    kind = KIND[name]
    if kind in ("text", "enum"):
        return F.col(f"_s_{name}")
    if kind == "uuid":
        return F.lower(F.col(f"_s_{name}"))
    if kind == "money":
        return J.money_amount(conv(name))
    if kind == "int":
        return conv(name).try_cast("int")  # null beyond an int, though the message may be valid
    return conv(name)


def _default(f: M.Field, as_of: Column) -> Column:
    if f.default == "generated":
        position = [F.col(c) for c in POSITION]
        if f.name == "event_id":
            return K.position_event_id(*position)
        return K.position_idempotency_key(*position)
    if f.default == "as_of":
        return as_of
    return F.lit(f.default)


def as_of_literal(as_of: datetime | None) -> Column:
    return F.lit(as_of or C.DEFAULT_AS_OF).cast("timestamp")


def decoded_columns(as_of: datetime | None = None) -> list[Column]:
    """The typed wide-row columns of a parsed message; NULL everywhere unless it decodes as an event."""
    etype = F.col("_etype")
    ok = F.col("_v").isNotNull() & known_type()
    ts = as_of_literal(as_of)
    cols = []
    for f in M.ENVELOPE:
        val = _typed(f.name)
        if f.default is not None:
            val = F.when(value(f.name).absent, _default(f, ts)).otherwise(val)
        cols.append(F.when(ok, val).cast(M.SPARK_TYPES[f.kind]).alias(f.name))
    for name, kind in M.payload_columns():
        typed = _typed(name)
        expr = None
        for t, f in M.types_with(name).items():
            val = typed if f.default is None else F.when(value(name).absent, F.lit(f.default)).otherwise(typed)
            expr = F.when(etype == t, val) if expr is None else expr.when(etype == t, val)
        cols.append(F.when(ok, expr).cast(M.SPARK_TYPES[kind]).alias(name))
    return cols


def decode(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Typed wide event rows of every message, with `decoded` telling whether the value was an event."""
    p = parse(messages)
    return p.select("*", (F.col("_v").isNotNull() & known_type()).alias("decoded"), *decoded_columns(as_of))


# ---------------------------------------------------------------- validation

def envelope_errors() -> list[Column]:
    """Candidate fault names of the seven envelope fields (NULL where the field is fine)."""
    out = [F.when(~known_type(), F.lit("event_type"))]
    for name in ("subscription_id", "customer_id"):
        out.append(F.when(~J.is_uuid(F.col(f"_s_{name}")), F.lit(name)))
    for name in ("event_id", "event_version", "idempotency_key"):
        x = value(name)
        out.append(F.when(x.present & ~x.is_string, F.lit(name)))
    out.append(F.when(value("occurred_at").present & conv("occurred_at").isNull(), F.lit("occurred_at")))
    return out


def _field_bad(f: M.Field) -> Column:
    """True when one payload field breaks its rule (an absent key only when required)."""
    x = value(f.name)
    if f.kind == "text":
        bad = ~x.is_string
    elif f.kind == "enum":
        bad = ~F.coalesce(x.s.isin(*f.domain), F.lit(False))
    elif f.kind == "money":
        bad = ~J.money_ok(conv(f.name))
    elif f.kind in ("time", "bool"):
        bad = conv(f.name).isNull()
    elif f.kind == "int":
        n = conv(f.name)
        bad = n.isNull() | (n < F.lit(f.minimum or 0))
    else:
        raise ValueError(f.kind)
    if f.required:
        return x.absent | bad
    return x.present & bad


def payload_errors() -> list[Column]:
    etype = F.col("_etype")
    out = []
    for t, fields in M.PAYLOADS.items():
        for f in fields:
            out.append(F.when((etype == t) & _field_bad(f), F.lit(f.name)))
    refund, original = conv("refund_amount"), conv("original_amount")
    over = J.money_ok(refund) & J.money_ok(original) & (refund > original)
    out.append(F.when((etype == "refund") & over, F.lit("refund_amount")))
    return out


def allowed_keys(etype: Column) -> Column:
    expr = None
    for t in C.EVENT_TYPES:
        arr = F.array(*[F.lit(k) for k in M.allowed_keys(t)])
        expr = F.when(etype == t, arr) if expr is None else expr.when(etype == t, arr)
    return expr


def extra_keys() -> Column:
    """Keys outside the type's closed schema, sorted as written (case matters)."""
    return F.sort_array(F.array_except(F.col("_keys"), allowed_keys(F.col("_etype"))))


def _sorted_set(parts: list[Column], extra: Column | None = None) -> Column:
    arr = F.array_compact(F.array(*parts))
    if extra is not None:
        arr = F.concat(arr, extra)
    return F.sort_array(F.array_distinct(arr))


def error_fields() -> Column:
    """Every field at fault: ['value'] for a non-object, ['event_type'] for an unknown type, else all."""
    full = _sorted_set(envelope_errors() + payload_errors(), extra_keys())
    return (F.when(F.col("_v").isNull(), F.array(F.lit("value")))
            .when(~known_type(), F.array(F.lit("event_type")))
            .otherwise(full))


def with_validation(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("error_fields", error_fields()).withColumn("valid", F.size("error_fields") == 0)


def validate(messages: DataFrame) -> DataFrame:
    """One row per input row: position, event_id, event_type, subscription_id, valid, error_fields."""
    p = with_validation(parse(messages))
    sub = F.col("_s_subscription_id")
    return p.select(*POSITION, F.col("_s_event_id").alias("event_id"), F.col("_etype").alias("event_type"),
                    F.when(J.is_uuid(sub), F.lower(sub)).alias("subscription_id"), "valid", "error_fields")


def decode_validated(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Wide decoded rows plus `valid` and `error_fields`, from one parse of each value."""
    return with_validation(decode(messages, as_of))


def wide(df: DataFrame, *extra: str) -> DataFrame:
    """Only the position, message columns and typed wide columns (drops the parse internals)."""
    return df.select(*POSITION, "key", "timestamp", *extra, *[c for c, _ in M.wide_columns()])


# ---------------------------------------------------------------- field-level reports

def timestamp_fields(messages: DataFrame) -> DataFrame:
    """One row per (position, time key present in a JSON object value): raw, ok, ts, iso."""
    p = parse(messages)
    entries = F.array(*[F.struct(F.lit(n).alias("field"), value(n).present.alias("present"),
                                 value(n).raw_text().alias("raw"), conv(n).alias("ts")) for n in M.TIME_FIELDS])
    e = p.select(*POSITION, F.explode(F.filter(entries, lambda s: F.coalesce(s["present"], F.lit(False))))
                 .alias("e"))
    e = e.select(*POSITION, "e.field", "e.raw", "e.ts").dropDuplicates([*POSITION, "field"])
    return e.select(*POSITION, "field", "raw", F.col("ts").isNotNull().alias("ok"), "ts",
                    J.iso_text(F.col("ts")).alias("iso"))


def money_fields(messages: DataFrame) -> DataFrame:
    """One row per (position, money key present for its type): raw, ok, amount."""
    p = parse(messages)
    entries = []
    for t, names in M.MONEY_FIELDS.items():
        for n in names:
            entries.append(F.when((F.col("_etype") == t) & value(n).present,
                                  F.struct(F.lit(n).alias("field"), value(n).raw_text().alias("raw"),
                                           conv(n).alias("d"))))
    e = p.select(*POSITION, F.explode(F.array_compact(F.array(*entries))).alias("e"))
    e = e.select(*POSITION, "e.field", "e.raw", "e.d").dropDuplicates([*POSITION, "field"])
    return e.select(*POSITION, "field", "raw", J.money_ok(F.col("d")).alias("ok"),
                    J.money_amount(F.col("d")).alias("amount"))


def envelope_peek(messages: DataFrame) -> DataFrame:
    """The seven envelope fields as written (JSON strings only), without touching the payload.

    Only the envelope keys are lifted out of the value, so the parse stays narrow.
    """
    df = messages.withColumn("_text", J.utf8_text(F.col("value")))
    v, _ = J.parse_object(F.col("_text"))
    df = df.withColumn("_v", v).withColumn("_e", F.when(F.col("_v").isNotNull(),
                                                        J.get_all(F.col("_v"), M.ENVELOPE_NAMES)))
    cols = [J.Value(F.col("_e")[n]).s.alias(n) for n in M.ENVELOPE_NAMES]
    return distinct_positions(df.select(*POSITION, *cols))


def keep_after_dedup(df: DataFrame, flag: str) -> DataFrame:
    """Deduplicate positions, then keep rows whose `flag` is true.

    Filtering after the dedup aggregate keeps Catalyst from pushing the predicate under the parse,
    where it would inline (and so repeat) the JSON parse inside the filter condition.
    """
    return distinct_positions(df).filter(F.col(flag)).drop(flag)


def envelope_validation(messages: DataFrame) -> DataFrame:
    p = parse(messages)
    errs = _sorted_set(envelope_errors())
    out = p.select(*POSITION, (F.size(errs) == 0).alias("valid"), errs.alias("error_fields"),
                   F.col("_v").isNotNull().alias("_keep"))
    return keep_after_dedup(out, "_keep")


def schema_drift(messages: DataFrame) -> DataFrame:
    p = parse(messages)
    extra = extra_keys()
    out = p.select(*POSITION, F.col("_etype").alias("event_type"), extra.alias("extra_keys"),
                   (F.col("_v").isNotNull() & known_type() & (F.size(extra) > 0)).alias("_keep"))
    return keep_after_dedup(out, "_keep")


def defaults_report(messages: DataFrame) -> DataFrame:
    """Which absent keys took a default, and the resulting text of the defaulted columns."""
    p = parse(messages)
    etype = F.col("_etype")
    filled = []
    for f in M.ENVELOPE:
        if f.default is not None:
            filled.append(F.when(value(f.name).absent, F.lit(f.name)))
    for t, fields in M.PAYLOADS.items():
        for f in fields:
            if f.default is not None:
                filled.append(F.when((etype == t) & value(f.name).absent, F.lit(f.name)))

    def text_of(name: str) -> Column:
        x = value(name)
        return (F.when(x.t.isin("BOOLEAN", *J.INT_TYPES), F.try_variant_get(x.x, "$", "string"))
                .when(x.is_string, x.s)
                .when(x.t != "VOID", F.to_json(x.x)))

    def column(name: str, owners: dict[str, object]) -> Column:
        expr = None
        for t, default in owners.items():
            val = text_of(name)
            if default is not None:
                dtext = str(default).lower() if isinstance(default, bool) else str(default)
                val = F.when(value(name).absent, F.lit(dtext)).otherwise(val)
            expr = F.when(etype == t, val) if expr is None else expr.when(etype == t, val)
        return expr.alias(name)

    out = p.select(
        *POSITION, etype.alias("event_type"),
        F.sort_array(F.array_compact(F.array(*filled))).alias("filled_fields"),
        column("event_version", {t: "1.0" for t in C.EVENT_TYPES}),
        column("source", {"new_subscription": "web"}),
        column("auto_renew", {"new_subscription": True, "expiry": None}),
        column("renewal_attempt", {"renewal": 1}),
        column("refund_eligible", {"cancellation": False}),
        (F.col("_v").isNotNull() & known_type()).alias("_keep"))
    return keep_after_dedup(out, "_keep")


def topic_route(messages: DataFrame) -> DataFrame:
    """The event topic each message's type routes to, and whether it sits there."""
    df = messages.withColumn("_text", J.utf8_text(F.col("value")))
    v, _ = J.parse_object(F.col("_text"))
    df = df.withColumn("_v", v).withColumn("_etype", J.Value(J.get(F.col("_v"), "event_type")).s)
    route = F.when(known_type(), F.concat(F.lit(C.TOPIC_PREFIX), F.col("_etype")))
    out = df.select(*POSITION, F.col("_etype").alias("event_type"), route.alias("route_topic"),
                    F.coalesce(route == F.col("topic"), F.lit(False)).alias("on_route"))
    return distinct_positions(out)
