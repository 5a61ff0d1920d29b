"""Removing passages that an earlier document already holds, word for word.

A window is a run of `length` consecutive words. Every window of every document is compared with those of all
others through two hashes: one picks the shard in which it is compared, the other is what the shard compares. Instead
of a row per window, tasks pack the hashes of many documents by shard, so that a shard is one bounded set of arrays.
It answers with one bit per window, packed again by groups of documents.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .words import MULTIPLIER, split_words, window_hashes, word_hashes

WINDOWS_PER_SHARD = 2_000_000
WORDS_AT_ONCE = 1_000_000
DOCUMENTS_PER_GROUP = 20_000
SAMPLED_DOCUMENTS = 20_000
COMMON_SHARE = 0.001
PACKED = "shard int, common boolean, ids binary, keys binary, counts binary, hashes binary"
# For a group of documents: ids, row keys, and the bytes of bits for each. In group -1 stand the common windows:
# the smallest ids that have them, and their hashes as keys.
ANSWERS = "bucket int, shard int, ids binary, keys binary, sizes binary, bits binary"
BY_DOCUMENT = "id long, key long, answers binary"


def _places(words: np.ndarray, length: int) -> np.ndarray:
    """A second hash of each window of word hashes, which doesn't follow from its first one."""
    return window_hashes((words ^ (words >> np.uint64(29))) * MULTIPLIER, length)


def _windows(texts: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both hashes of the windows of all texts in a row, and how many windows each text has."""
    words = [split_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    of_words = word_hashes([w for ws in words for w in ws])
    hashes, places = window_hashes(of_words, length), _places(of_words, length)
    counts = np.maximum(sizes - length + 1, 0)
    starts = np.cumsum(sizes) - sizes
    inside = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return hashes[inside], places[inside], counts


def _by_shard(places: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, with the numbers of its windows in ascending order."""
    shard_of = (places % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard_of, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(shard_of[order])) + 1):
        if len(own):
            yield int(shard_of[own[0]]), own


def _is_in(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(hashes), bool)
    return table[np.minimum(np.searchsorted(table, hashes), len(table) - 1)] == hashes


def _common_windows(docs: DataFrame, length: int) -> np.ndarray:
    """Hashes of windows that about one document in a thousand or more holds, sorted.

    Found in a sample of documents. They decide only where a window is compared, never the result. There are at
    most a thousand times as many as an average document has windows, whatever the number of documents.
    """
    total = docs.count()
    least = max(10, int(SAMPLED_DOCUMENTS * COMMON_SHARE / 2))
    if total * COMMON_SHARE < least:
        return np.zeros(0, np.uint64)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for text in b["text"]:
                yield pd.DataFrame({"hash": np.unique(_windows([text], length)[0]).view(np.int64)})

    sample = docs.sample(min(1.0, SAMPLED_DOCUMENTS / total), seed=1).select("text")
    counts = sample.mapInPandas(windows, "hash long").groupBy("hash").count().where(F.col("count") >= least)
    return np.sort(counts.select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64))


def _pack(length: int, shards: int, common: np.ndarray):
    """Documents to packed windows: for each shard the ids, row keys, window counts and hashes."""

    def packed(ids: np.ndarray, keys: np.ndarray, texts: list) -> Iterator[tuple]:
        hashes, places, counts = _windows(texts, length)
        owner = np.repeat(np.arange(len(ids)), counts)
        often = _is_in(hashes, common)
        # A common window goes to its shard once, with the smallest id of this batch that has it.
        order = np.lexsort((ids[owner[often]], hashes[often]))
        seen, first = np.unique(hashes[often][order], return_index=True)
        smallest = ids[owner[often]][order][first] if len(seen) else np.zeros(0, np.int64)
        for s, own in _by_shard(places[often][order][first], shards):
            yield s, True, smallest[own].tobytes(), b"", b"", seen[own].tobytes()
        hashes, owner = hashes[~often], owner[~often]
        for s, own in _by_shard(places[~often], shards):
            docs, n = np.unique(owner[own], return_counts=True)
            yield s, False, ids[docs].tobytes(), keys[docs].tobytes(), n.astype(np.int32).tobytes(), hashes[own].tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in PACKED.split(", ")]
        for b in batches:
            ids, keys, texts = b["id"].to_numpy(np.int64), b["key"].to_numpy(np.int64), b["text"].tolist()
            size = np.cumsum([len(t) // 6 for t in texts]) // WORDS_AT_ONCE
            for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(size)) + 1):
                yield pd.DataFrame(list(packed(ids[part], keys[part], [texts[i] for i in part])), columns=columns)

    return run


def _compare(shard: pd.DataFrame, groups: int) -> pd.DataFrame:
    """One shard's windows: for each document a bit per window, set if a smaller id has the same window."""
    number = int(shard["shard"].iloc[0])
    joined = lambda rows, name, kind: np.frombuffer(b"".join(rows[name]), kind)
    often, rest = shard[shard["common"]], shard[~shard["common"]]
    hashes, ids = joined(often, "hashes", np.uint64), joined(often, "ids", np.int64)
    order = np.lexsort((ids, hashes))
    seen, first = np.unique(hashes[order], return_index=True)
    out = [(-1, number, ids[order][first].tobytes(), seen.tobytes(), b"", b"")] if len(seen) else []

    ids, keys = joined(rest, "ids", np.int64), joined(rest, "keys", np.int64)
    counts, hashes = joined(rest, "counts", np.int32), joined(rest, "hashes", np.uint64)
    if len(hashes):
        owner = np.repeat(ids, counts)
        order = np.argsort(hashes)
        starts = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
        smallest = np.minimum.reduceat(owner[order], starts)
        taken = np.zeros(len(hashes), bool)
        taken[order] = np.repeat(smallest, np.diff(np.r_[starts, len(hashes)])) < owner[order]
        ends = np.cumsum(counts)
        hit = np.flatnonzero(np.logical_or.reduceat(taken, ends - counts))
        group_of = keys[hit] % groups
        for g in np.unique(group_of):
            own = hit[group_of == g]
            bits = b"".join(np.packbits(taken[ends[d] - counts[d]:ends[d]]).tobytes() for d in own)
            out.append((int(g), number, ids[own].tobytes(), keys[own].tobytes(), ((counts[own] + 7) // 8).tobytes(), bits))
    return pd.DataFrame(out, columns=[c.split()[0] for c in ANSWERS.split(", ")])


def _by_document(group: pd.DataFrame) -> pd.DataFrame:
    """One row for each document of a group, with the answers of all shards in a row: shard, bytes, bits."""
    found: dict[tuple[int, int], list[bytes]] = {}
    for shard, ids, keys, sizes, bits in zip(*(group[c] for c in ("shard", "ids", "keys", "sizes", "bits"))):
        sizes, at = np.frombuffer(sizes, np.int32).tolist(), 0
        for doc, size in zip(zip(np.frombuffer(ids, np.int64).tolist(), np.frombuffer(keys, np.int64).tolist()), sizes):
            found.setdefault(doc, []).append(struct.pack("<ii", shard, size) + bits[at:at + size])
            at += size
    return pd.DataFrame([(*doc, b"".join(a)) for doc, a in found.items()], columns=["id", "key", "answers"])


def _remove(text: str | None, doc_id: int, answers: bytes, length: int, shards: int, common: np.ndarray,
            owners: np.ndarray) -> tuple[str, int, int]:
    words = split_words(text)
    if not answers and not len(common) or len(words) < length:
        return b" ".join(words).decode(), len(words), 0
    hashes, places, _ = _windows([text], length)
    often = _is_in(hashes, common)
    taken = np.zeros(len(hashes), bool)
    taken[often] = owners[np.searchsorted(common, hashes[often])] < doc_id
    rest = np.flatnonzero(~often)
    windows_of = {s: rest[own] for s, own in _by_shard(places[rest], shards)} if answers else {}
    at = 0
    while at < len(answers):
        shard, size = struct.unpack_from("<ii", answers, at)
        own = windows_of[shard]
        taken[own] = np.unpackbits(np.frombuffer(answers, np.uint8, size, at + 8), count=len(own))
        at += 8 + size
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(taken)] += taken
    edges[length:length + len(taken)] -= taken
    keep = np.cumsum(edges)[:-1] == 0
    return b" ".join(w for w, k in zip(words, keep) if k).decode(), len(words), int(len(words) - keep.sum())


def remove_repeated_spans(docs: DataFrame, id_col: str, text: str, length: int = 13) -> DataFrame:
    """`docs` with `kept_text`, `n_words` and `n_removed`: each text without the words of windows whose word
    sequence also starts in a document with a smaller id. All windows are judged on the texts as given.

    The words that stay are joined by single spaces. Texts shorter than a window stay whole, null ones give an
    empty text. Rows that repeat an id don't count as smaller than each other. Rows with a null id are neither
    changed nor compared. Ids must be numbers. Windows are equal if their 64-bit hashes and their shards are; since
    the number of shards grows with the words, about one wrong match is expected in 10^13 words.
    """
    # The id is part of the key, so that the answers for copies of one text are dealt over all groups.
    docs = docs.withColumn("_key", F.xxhash64(id_col, text))
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), F.col("_key").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("letters")).first()
    shards = size["letters"] // 6 // WINDOWS_PER_SHARD + 1
    groups = size["documents"] // DOCUMENTS_PER_GROUP + 1
    common = _common_windows(rows, length)
    answers = stored(rows.mapInPandas(_pack(length, shards, common), PACKED)
                     .groupBy("shard").applyInPandas(lambda shard: _compare(shard, groups), ANSWERS), "repeated-windows")
    owners = np.full(len(common), np.iinfo(np.int64).max)
    for r in answers.where("bucket = -1").select("ids", "keys").collect() if len(common) else []:
        owners[np.searchsorted(common, np.frombuffer(r["keys"], np.uint64))] = np.frombuffer(r["ids"], np.int64)

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def removed(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ids, replies in batches:
            yield pd.DataFrame([_remove(t, i, r or b"", length, shards, common, owners)
                                for t, i, r in zip(texts, ids, replies)], columns=["kept_text", "n_words", "n_removed"])

    per_doc = answers.where("bucket >= 0").groupBy("bucket").applyInPandas(lambda group: _by_document(group), BY_DOCUMENT) \
        .toDF("_id", "_row_key", "_answers")
    matched = docs.join(per_doc, (F.col(id_col) == F.col("_id")) & (F.col("_key") == F.col("_row_key")), "left")
    # A row without an id counts as smaller than all others, so nothing is taken from it.
    smallest = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    kept = [c for c in docs.columns if c not in ("_key", "kept_text", "n_words", "n_removed")]
    return matched.withColumn("_out", removed(F.col(text), smallest, F.col("_answers"))).select(*kept, "_out.*")
