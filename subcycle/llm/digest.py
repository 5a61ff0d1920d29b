"""Document fingerprints that stay similar when a text is edited: quartile codes of hashed byte triplets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
BYTES_AT_ONCE = 1 << 20
# The members of a triplet, as offsets in a window of five bytes that slides over the text.
TRIPLETS = ((0, 1, 2), (0, 2, 3), (0, 3, 4))
FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Two digests without anything in common differ by 1.25 quartiles in each bucket on average.
UNRELATED = 1.25 * BUCKETS
LENGTH_STEP = 4


def bucket_counts(data: bytes) -> np.ndarray:
    """How many of the text's byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, max(0, len(data) - 4), BYTES_AT_ONCE):
        b = np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE + 4, len(data) - at), at).astype(np.uint32)
        n = len(b) - 4
        mixed = [b * np.uint32(f) for f in FACTORS]
        for k, offsets in enumerate(TRIPLETS):
            h = mixed[0][offsets[0]:offsets[0] + n] + np.uint32(k * 0x27D4EB2F)
            for part, o in zip(mixed[1:], offsets[1:]):
                h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + part[o:o + n]
            counts += np.bincount((h ^ (h >> np.uint32(13))) * np.uint32(0x297A2D39) >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest_of(text: str | None) -> str:
    """130 hexadecimal digits: the length on a logarithmic scale, and for each bucket the quartile of its count.

    A null text counts as empty. Texts of under five bytes have no triplets, and differ in their length only.
    """
    data = text.encode("utf-8", "replace") if text else b""
    counts = bucket_counts(data)
    quartile = (counts[:, None] > np.percentile(counts, [25, 50, 75], method="lower")).sum(1).reshape(-1, 4)
    codes = (quartile << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    return f"{min(255, round(8 * np.log2(len(data) + 1))):02x}" + codes.tobytes().hex()


def likeness_of(a: str, b: str) -> float:
    """1 for equal digests, down to 0 for digests that differ as much as those of unrelated data."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    apart = abs(int(x[0]) - int(y[0])) / LENGTH_STEP
    quartiles = [(d[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int8) for d in (x, y)]
    apart += np.abs(quartiles[0] - quartiles[1]).sum()
    return float(max(0.0, 1 - apart / UNRELATED))


def text_digest(text: Column) -> Column:
    @F.pandas_udf("string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([digest_of(t) for t in texts], dtype=object)

    return digest(text)


def digest_likeness(a: Column, b: Column) -> Column:
    """The likeness of two digest columns, from 0 to 1; null if either is null."""

    @F.pandas_udf("double")
    def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) if x and y else None for x, y in zip(left, right)], dtype="float64")

    return likeness(a, b)
