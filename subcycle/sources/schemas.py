"""Declared schemas of the message stream and the five operational tables, plus the other inputs."""

from __future__ import annotations

MESSAGE = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"

CUSTOMERS = ("id string, email string, name string, country string, created_at timestamp, "
             "updated_at timestamp")

SUBSCRIPTIONS = ("id string, customer_id string, plan string, status string, started_at timestamp, "
                 "expires_at timestamp, cancelled_at timestamp, amount_usd decimal(10,2), auto_renew boolean, "
                 "created_at timestamp, updated_at timestamp")

TRANSACTIONS = ("id string, subscription_id string, customer_id string, event_type string, status string, "
                "amount_usd decimal(10,2), idempotency_key string, kafka_offset bigint, kafka_partition int, "
                "kafka_topic string, processed_at timestamp, metadata string")

LIFECYCLE_EVENTS = ("id bigint, subscription_id string, customer_id string, event_type string, "
                    "previous_status string, new_status string, performed_by string, notes string, "
                    "event_payload string, created_at timestamp")

DLQ_EVENTS = ("id bigint, source_topic string, event_payload string, error_reason string, retry_count int, "
              "resolved boolean, created_at timestamp")

SERVICE_LOGS = "log_file string, line string"

SUPPORT_REQUESTS = ("request_id string, action string, subscription_id string, transaction_id string, "
                    "agent_id bigint, role string, requested_at timestamp, extend_days int, "
                    "refund_fraction decimal(3,2), reason string, note string")

CHARGES = ("charge_id string, subscription_id string, customer_id string, kind string, plan string, "
           "term_days int, amount_usd decimal(10,2), attempt int, outcome string, charged_at timestamp, "
           "previous_expiry timestamp, source string, auto_renew boolean")

TABLES = {
    "messages": MESSAGE,
    "archived_messages": MESSAGE,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "transactions": TRANSACTIONS,
    "lifecycle_events": LIFECYCLE_EVENTS,
    "dlq_events": DLQ_EVENTS,
    "service_logs": SERVICE_LOGS,
    "support_requests": SUPPORT_REQUESTS,
    "charges": CHARGES,
}

# The five operational tables, in dependency order.
OPERATIONAL = ("customers", "subscriptions", "transactions", "lifecycle_events", "dlq_events")

# Column defaults of the operational tables; "as_of" means the load's clock.
DEFAULTS = {
    "customers": {"country": "IN", "created_at": "as_of", "updated_at": "as_of"},
    "subscriptions": {"status": "active", "auto_renew": True, "started_at": "as_of",
                      "created_at": "as_of", "updated_at": "as_of"},
    "transactions": {"status": "success", "metadata": "{}", "processed_at": "as_of"},
    "lifecycle_events": {"performed_by": "system", "event_payload": "{}", "created_at": "as_of"},
    "dlq_events": {"retry_count": 0, "resolved": False, "created_at": "as_of"},
}
