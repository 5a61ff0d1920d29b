"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import connected_components
from .rows import numbered, without

HASHES_AT_ONCE = 1 << 16
SEED = 42


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text: bit i is 1 if over half of its shingles' hashes have it.

    ASCII letters are lower-cased; a shingle is `shingle_words` words joined by spaces, repeats included. A
    text with fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        part = words[at:min(at + HASHES_AT_ONCE, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words \
            else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """`docs` with the SimHash of each whole text as a bigint column."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def close_pairs(prints: DataFrame, max_bits: int, crowd: int = 100) -> DataFrame:
    """Links `a, b` between the ids of distinct fingerprints, such that all that differ in at most `max_bits`
    bits are connected. `prints` has one row (`fingerprint`, `id`) for each distinct fingerprint.

    The 64 bits are split into `max_bits` + 3 blocks. Fingerprints that close agree on three of them at least,
    so every choice of three is a join key; what meets there is verified by counting the differing bits.
    Keys that more than `crowd` fingerprints share, as in a large group of near copies, would meet in too many
    pairs. Their fingerprints are linked through the values between them instead: two fingerprints are close
    exactly if flipping half of the bits in each can give the same value. That takes a fixed number of rows
    for each fingerprint and finds the same links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("v"))
                     for i, mask in enumerate(_block_masks(max_bits + 3))])
    blocks = prints.select("fingerprint", "id", F.inline(keys))
    sizes = stored(blocks.groupBy("k", "v").agg(F.count("*").alias("n")).where("n > 1"), "blocks")
    shared = stored(blocks.join(sizes, ["k", "v"]), "shared-blocks")
    left, right = (shared.where(F.col("n") <= crowd).select("k", "v", F.col("fingerprint").alias(f"f{s}"),
                                                            F.col("id").alias(s)) for s in "ab")
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    pairs = left.join(right, ["k", "v"]).where((F.col("fa") < F.col("fb")) & near).select("a", "b")
    crowded = shared.where(F.col("n") > crowd).select("fingerprint", "id").distinct()
    between = stored(crowded.select("id", F.inline(_between(F.col("fingerprint"), max_bits))), "between")
    centres = between.groupBy("k", "v").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(between.join(centres, ["k", "v"]).select(F.col("id").alias("a"), "b")).distinct()


def _block_masks(blocks: int) -> list[int]:
    """The masks that keep three of `blocks` even runs of the 64 bits."""
    ends = [64 * i // blocks for i in range(blocks + 1)]
    runs = [(1 << hi) - (1 << lo) for lo, hi in zip(ends, ends[1:])]
    return [sum(chosen) for chosen in combinations(runs, 3)]


def _between(fingerprint: Column, max_bits: int) -> Column:
    """All values up to `max_bits` // 2 flips away; for an odd distance also with any one bit left open."""
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    values = F.transform(F.array(*[F.lit(_signed(m)) for m in flips]), fingerprint.bitwiseXOR)
    opened = list(enumerate(~(1 << b) for b in range(64))) if max_bits % 2 else [(-1, -1)]
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).alias("m")) for k, m in opened])
    return F.flatten(F.transform(masks, lambda o: F.transform(
        values, lambda v: F.struct(o["k"].alias("k"), v.bitwiseAND(o["m"]).alias("v")))))


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(docs: DataFrame, id_col: str, text: str, shingle_words: int = 3, max_bits: int = 2
                          ) -> DataFrame:
    """One row `id_col, fingerprint, component_id` per row of `docs`.

    The component is the smallest id reachable over fingerprints that differ in at most `max_bits` bits, the
    row's own included. Equal fingerprints are first reduced to one, so exact copies cost one row each. Texts
    without words share fingerprint 0 and are linked like any other. Rows that repeat an id keep one row each;
    a null id takes the component of its fingerprint, which is null if no row with that fingerprint has an id.
    """
    own = stored(with_fingerprint(docs.select(id_col, text), text, shingle_words).select(id_col, "fingerprint"),
                 "fingerprints")
    prints = stored(own.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("id")),
                    "distinct-fingerprints")
    linked = connected_components(close_pairs(prints, max_bits), "a", "b")
    groups = prints.join(linked, prints["id"] == linked["node"], "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return own.join(groups, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text: str, shingle_words: int = 3, max_bits: int = 2
                         ) -> DataFrame:
    """`docs` with one row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by their place, not their id. So a group whose ids are all null keeps one row too, of a repeated
    row one stays, and a text that shares its id with a copy of another text is kept.
    """
    rows = numbered(docs)
    # Sorts by id, null last, and then by row.
    key = F.struct(F.col("doc")[id_col].isNull().alias("none"), F.col("doc")[id_col].alias("id"), "row")
    groups = near_duplicate_groups(rows.select(key.alias("key"), F.col("doc")[text].alias("text")), "key", "text", shingle_words, max_bits)
    return without(rows, groups.where(F.col("component_id") != F.col("key")).select("key.row"))
