"""Reference data of the subscription domain: event types, domains, prices, topics and lifecycle rules.

Every value here is part of the wire and table contract, so it is stated once, in natural order.
"""

from __future__ import annotations

from datetime import datetime, timezone

# The six event types, in the order the lifecycle design lists them.
EVENT_TYPES = ("new_subscription", "renewal", "cancellation", "refund", "expiry", "extension")

# Subscription statuses (the `subscription_status` enum of the operational schema).
STATUSES = ("active", "expired", "cancelled", "pending_renewal", "suspended")

# Transaction statuses of the ledger.
TRANSACTION_STATUSES = ("success", "failed", "refunded", "pending")

# Plans, ranked from the lowest tier (0) to the highest (2), and their monthly list prices in USD.
PLANS = ("basic", "premium", "enterprise")
PLAN_PRICES = {"basic": "4.99", "premium": "9.99", "enterprise": "29.99"}

# Closed value domains of event fields.
SOURCES = ("web", "mobile", "cs_portal", "partner")
CANCELLATION_REASONS = ("user_requested", "payment_failure", "cs_initiated", "fraud", "duplicate", "other")
REFUND_REASONS = ("cancellation", "billing_error", "duplicate_charge", "cs_goodwill", "chargeback", "other")
EXTENSION_REASONS = ("goodwill", "service_outage", "promo_code", "payment_grace", "cs_reinstatement", "other")

# Terms sold, in days, and the day counts support may grant as an extension.
TERM_DAYS = (30, 90, 365)

# Expected share of each event type in the event stream.
EXPECTED_MIX = {
    "renewal": 0.40,
    "new_subscription": 0.25,
    "expiry": 0.15,
    "cancellation": 0.10,
    "refund": 0.07,
    "extension": 0.03,
}

# Topic names: one per event type, a dead-letter topic beside each, and the audit topic.
TOPIC_PREFIX = "sub."
DLQ_SUFFIX = ".dlq"
EVENT_TOPICS = tuple(TOPIC_PREFIX + t for t in EVENT_TYPES)
DLQ_TOPICS = tuple(t + DLQ_SUFFIX for t in EVENT_TOPICS)
AUDIT_TOPIC = "sub.audit_log"
ALL_TOPICS = EVENT_TOPICS + DLQ_TOPICS + (AUDIT_TOPIC,)
DEFAULT_PARTITIONS = 3

# The 17 allowed lifecycle transitions: (status before, event type) -> status after.
# None stands for "no subscription yet". A refund leaves the status as it is.
TRANSITIONS = {
    (None, "new_subscription"): "active",
    ("active", "renewal"): "active",
    ("active", "cancellation"): "cancelled",
    ("active", "refund"): "active",
    ("active", "expiry"): "expired",
    ("active", "extension"): "active",
    ("pending_renewal", "renewal"): "active",
    ("pending_renewal", "cancellation"): "cancelled",
    ("pending_renewal", "expiry"): "expired",
    ("pending_renewal", "extension"): "active",
    ("expired", "renewal"): "active",
    ("expired", "refund"): "expired",
    ("expired", "extension"): "active",
    ("cancelled", "refund"): "cancelled",
    ("cancelled", "extension"): "active",
    ("suspended", "cancellation"): "cancelled",
    ("suspended", "extension"): "active",
}

# Renewal attempts after which a failing subscription is swept to expiry.
MAX_RENEWAL_ATTEMPTS = 3


# Default clock for runs that do not pass one: the end of the event window.
DEFAULT_AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)

# Statistics of the ingest are counted over windows of this many seconds.
STATS_SECONDS = 30
