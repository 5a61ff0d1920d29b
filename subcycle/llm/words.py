"""Words and their hashes, shared by the operators that compare word sequences.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
On UTF-8 bytes that is what `bytes.split()` returns.
"""

from __future__ import annotations

import numpy as np
import xxhash

# The same definition for the JVM's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of `length` consecutive word hashes (none if there are fewer)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(length):
        out *= MULTIPLIER
        out += hashes[j:j + n]
    # Mix the high bits into the low ones, so that any part of the hash can pick a shard.
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out
