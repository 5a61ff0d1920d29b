"""Keys and deterministic ids: idempotency keys, uuid-shaped hashes and partition assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def idempotency_key(subscription_id: Column, event_type: Column, occurred_at: Column) -> Column:
    """Hex SHA-256 of '<subscription_id>|<event_type>|<YYYY-MM-DD>' with the UTC day of occurred_at.

    `concat` (not `concat_ws`) keeps a NULL part from silently producing a key.
    """
    day = F.date_format(occurred_at, "yyyy-MM-dd")
    return F.sha2(F.concat(F.lower(subscription_id), F.lit("|"), event_type, F.lit("|"), day), 256)


def uuid_from(*parts: Column | str) -> Column:
    """A deterministic lower-case 8-4-4-4-12 id: the MD5 of the parts joined by ':'."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    h = F.md5(F.concat_ws(":", *cols))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def position_event_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Generated event id of a message that carries none: unique to its topic position."""
    return uuid_from("generated-event", topic, partition, offset)


def position_idempotency_key(topic: Column, partition: Column, offset: Column) -> Column:
    """Generated idempotency key of a message that carries none: matches no other message."""
    return F.sha2(F.concat_ws(":", F.lit("generated-key"), topic, partition.cast("string"),
                              offset.cast("string")), 256)


def key_partition(key_text: Column, n: int) -> Column:
    """Partition in 0..n-1 chosen by the key alone (Murmur3 of the key text), so one key stays together."""
    return F.pmod(F.hash(key_text), F.lit(n)).cast("int")


def stable_bigint_id(*parts: Column) -> Column:
    """A positive bigint id above 2**62 hashed from the parts; clear of small serial ids already stored."""
    return F.pmod(F.xxhash64(*parts), F.lit(2 ** 62)) + F.lit(2 ** 62)


def packed(key: Column | str) -> Column:
    """A key as bytes. A SHA-256 in hex takes about half its length, after a byte that no UTF-8 text has, so keys stay distinct."""
    text = F.col(key) if isinstance(key, str) else key
    return F.when(text.rlike("^[0-9a-f]{64}\\z"), F.concat(F.lit(b"\xff"), F.unhex(text))).otherwise(F.encode(text, "UTF-8"))
