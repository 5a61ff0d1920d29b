"""Placing documents on shards through a lookup table that the shards fill in turns."""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def slot_owners(shards: Sequence[str], slots: int) -> list[int]:
    """The shard (by position in `shards`) that owns each of `slots` slots.

    Each shard prefers the slots in an order of its own: a start and a stride that are hashed from its name.
    `slots` is prime, so every stride visits all of them. The shards take turns claiming their next free slot,
    so their counts differ by one at most, and when a shard is added or removed few slots change hands.
    """
    if slots < 3 or any(slots % i == 0 for i in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: a prime from 3 on is needed")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at most one for each slot")
    next_slot = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    stride = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    owners = [-1] * slots
    for turn in range(slots):
        k = turn % len(shards)
        while owners[next_slot[k]] >= 0:
            next_slot[k] = (next_slot[k] + stride[k]) % slots
        owners[next_slot[k]] = k
    return owners


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int) -> DataFrame:
    """The lookup table as rows `slot, shard`."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(1).select(F.posexplode(owners).alias("slot", "_owner")) \
        .select("slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))


def place_on_shards(docs: DataFrame, key: str, shards: Sequence[str], slots: int = 16381) -> DataFrame:
    """`docs` with the columns `slot` and `shard`, replaced if they exist.

    A row's slot is the hash of its key, and the slot names the shard. The table has `slots` rows whatever the
    size of `docs`, so it is broadcast and the documents are not shuffled. Rows with equal keys share a shard;
    rows with a null key are spread by a hash of all their columns instead.
    """
    docs = docs.drop("slot", "shard")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*docs.columns))
    placed = docs.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(slot_table(docs.sparkSession, shards, slots)), "slot") \
        .select(*docs.columns, "slot", "shard")
