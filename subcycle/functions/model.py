"""Declarative event model: one table of fields drives decoding, defaults, validation and encoding."""

from __future__ import annotations

from dataclasses import dataclass

from . import constants as C


@dataclass(frozen=True)
class Field:
    """One JSON field of an event.

    kind is one of text, uuid, enum, money, time, bool, int. `required` means an absent key is a fault;
    `default` is the value an absent key takes (None: no default). `domain` closes an enum, and `minimum`
    bounds an int from below.
    """

    name: str
    kind: str
    required: bool = True
    default: object = None
    domain: tuple = ()
    minimum: int | None = None


# The seven envelope fields every event carries, in wire order. Generated defaults are marked "generated".
ENVELOPE = (
    Field("event_id", "text", required=False, default="generated"),
    Field("event_type", "enum", domain=C.EVENT_TYPES),
    Field("event_version", "text", required=False, default="1.0"),
    Field("occurred_at", "time", required=False, default="as_of"),
    Field("subscription_id", "uuid"),
    Field("customer_id", "uuid"),
    Field("idempotency_key", "text", required=False, default="generated"),
)

# Each event type's own fields, in wire order.
PAYLOADS = {
    "new_subscription": (
        Field("plan", "enum", domain=C.PLANS),
        Field("amount_usd", "money"),
        Field("expires_at", "time"),
        Field("auto_renew", "bool", required=False, default=True),
        Field("source", "enum", required=False, default="web", domain=C.SOURCES),
    ),
    "renewal": (
        Field("plan", "enum", domain=C.PLANS),
        Field("amount_usd", "money"),
        Field("previous_expiry", "time"),
        Field("new_expiry", "time"),
        Field("renewal_attempt", "int", required=False, default=1, minimum=1),
    ),
    "cancellation": (
        Field("reason", "enum", domain=C.CANCELLATION_REASONS),
        Field("cancelled_by", "text"),
        Field("effective_date", "time"),
        Field("refund_eligible", "bool", required=False, default=False),
    ),
    "refund": (
        Field("transaction_id", "text"),
        Field("refund_amount", "money"),
        Field("original_amount", "money"),
        Field("reason", "enum", domain=C.REFUND_REASONS),
        Field("initiated_by", "text"),
    ),
    "expiry": (
        Field("plan", "enum", domain=C.PLANS),
        Field("expired_at", "time"),
        Field("auto_renew", "bool"),
    ),
    "extension": (
        Field("extended_by_days", "int", minimum=1),
        Field("previous_expiry", "time"),
        Field("new_expiry", "time"),
        Field("reason", "enum", domain=C.EXTENSION_REASONS),
        Field("extended_by", "text"),
    ),
}

# Spark type of each column of the wide event row, in column order.
SPARK_TYPES = {
    "text": "string",
    "uuid": "string",
    "enum": "string",
    "money": "decimal(10,2)",
    "time": "timestamp",
    "bool": "boolean",
    "int": "int",
}

ENVELOPE_NAMES = tuple(f.name for f in ENVELOPE)


def payload_columns() -> list[tuple[str, str]]:
    """(name, kind) of every payload column of the wide row, first appearance order across types."""
    seen: dict[str, str] = {}
    for fields in PAYLOADS.values():
        for f in fields:
            seen.setdefault(f.name, f.kind)
    return list(seen.items())


def wide_columns() -> list[tuple[str, str]]:
    """(name, spark type) of the wide event row: envelope then payload columns."""
    cols = [(f.name, SPARK_TYPES[f.kind]) for f in ENVELOPE]
    cols += [(n, SPARK_TYPES[k]) for n, k in payload_columns()]
    return cols


def types_with(name: str) -> dict[str, Field]:
    """Event types whose payload holds field `name`, with that type's definition of it."""
    return {t: f for t, fields in PAYLOADS.items() for f in fields if f.name == name}


def allowed_keys(event_type: str) -> tuple[str, ...]:
    """Closed key set of one event type: the envelope plus its own fields."""
    return ENVELOPE_NAMES + tuple(f.name for f in PAYLOADS[event_type])


TIME_FIELDS = ("occurred_at", "expires_at", "previous_expiry", "new_expiry", "effective_date", "expired_at")
MONEY_FIELDS = {"new_subscription": ("amount_usd",), "renewal": ("amount_usd",),
                "refund": ("refund_amount", "original_amount")}
