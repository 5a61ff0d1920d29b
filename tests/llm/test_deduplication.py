"""Near duplicates, repeated passages and components against plain Python."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from subcycle.llm import simhash, spans
from subcycle.llm.components import connected_components
from subcycle.llm.words import MULTIPLIER, window_hashes


def smallest_reachable(nodes, edges):
    """Each node's smallest reachable node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (201, 202), (201, 202)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(edges)
    linked = {n for e in edges if e[0] != e[1] for n in e}
    got = connected_components(spark.createDataFrame([*edges, (None, 5)], "s long, t long"), "s", "t").collect()
    assert len(got) == len(linked)
    assert {r["node"]: r["component"] for r in got} == \
        {n: c for n, c in smallest_reachable({n for e in edges for n in e}, edges).items() if n in linked}


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "s long, t long"), "s", "t").count() == 0


def plain_simhash(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_their_definition(rows):
    for text in [r[1] for r in rows[:40]] + ["A b", "A B c d Ä"]:
        assert simhash.fingerprint_of(text, 3) % (1 << 64) == plain_simhash(text, 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [1, 100])
def test_close_fingerprints_are_connected_whatever_the_crowd(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for c in centres for _ in range(8)}
    prints = sorted(prints | {0, 3, 1 << 63})
    table = spark.createDataFrame([(simhash._signed(p), i) for i, p in enumerate(prints)], "fingerprint long, id long")
    close = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= max_bits]
    found = [tuple(r) for r in simhash.close_pairs(table, max_bits, crowd).select("a", "b").collect()]
    ids = range(len(prints))
    assert smallest_reachable(ids, found) == smallest_reachable(ids, close)


def test_groups_of_odd_documents(docs, rows):
    got = simhash.near_duplicate_groups(docs, "doc_id", "text").collect()
    assert len(got) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in got}
    assert {group[i] for i in (0, *range(20, 26), None)} == {0}
    assert group[30] == group[31] == group[32] == 30


def test_one_document_of_each_group_stays(docs, nothing):
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns and 0 in ids and None not in ids and not set(range(20, 26)) & set(ids)
    assert ids.count(5) == 1  # a repeated row is a copy of itself
    assert simhash.drop_near_duplicates(nothing, "doc_id", "text").count() == 0


def test_copies_are_dropped_by_row_and_not_by_id(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(3))
    table = spark.createDataFrame([(1, a), (2, a), (2, b), (None, c), (None, c), (None, a)], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table, "doc_id", "text").collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {(1, a), (2, b), (None, c)}


def without_repeats(rows, length):
    """For each row the words that stay, by comparing all windows as tuples."""
    first, out = {}, []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1 if doc_id is not None else 0):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = {k for i in range(len(words) - length + 1) if doc_id is not None and first[tuple(words[i:i + length])] < doc_id
                for k in range(i, i + length)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("sampled", [20_000, 10])
def test_repeated_spans_match_brute_force(docs, rows, monkeypatch, sampled):
    """Also where windows of many documents are compared apart from the others."""
    monkeypatch.setattr(spans, "WINDOWS_PER_SHARD", 5_000)
    if sampled == 10:
        monkeypatch.setattr(spans, "COMMON_SHARE", 0.2)
        monkeypatch.setattr(spans, "SAMPLED_DOCUMENTS", 60)
    got = spans.remove_repeated_spans(docs, "doc_id", "text", 13)
    assert got.columns == [*docs.columns, "kept_text", "n_words", "n_removed"]
    key = lambda r: (r[0] is None, r[0] or 0, hashlib.md5(r[3].encode()).digest())
    assert sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=key) == \
        sorted(without_repeats(rows, 13), key=key)


def test_windows_with_equal_hashes_are_compared_in_different_shards():
    """Word hashes chosen so that different windows get the same first hash."""
    rng = np.random.default_rng(3)
    one, other = rng.integers(0, 1 << 64, (2, 500, 13), np.uint64)
    weights = np.array([pow(int(MULTIPLIER), 12 - j, 1 << 64) for j in range(13)], np.uint64)
    other[:, 12] += (one * weights).sum(1, np.uint64) - (other * weights).sum(1, np.uint64)
    apart = 0
    for a, b in zip(one, other):
        assert window_hashes(a, 13) == window_hashes(b, 13)
        apart += int(spans._places(a, 13)[0] % np.uint64(1000) != spans._places(b, 13)[0] % np.uint64(1000))
    assert apart >= 490


def test_spans_of_no_documents(nothing):
    assert spans.remove_repeated_spans(nothing, "doc_id", "text").count() == 0


def test_common_windows_are_found_in_the_sample(docs, monkeypatch):
    monkeypatch.setattr(spans, "COMMON_SHARE", 0.2)
    monkeypatch.setattr(spans, "SAMPLED_DOCUMENTS", 60)
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("id"), "text")
    assert len(spans._common_windows(rows, 13)) >= 18
