"""Merkle proofs against a tree built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from subcycle.llm.manifest import folded, merkle_proofs, row_hash


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(hashes, arity):
    """The root of a list of hashes, and the siblings of each on the way there."""
    level, at, siblings = list(hashes), list(range(len(hashes))), [[] for _ in hashes]
    while len(level) > 1:
        for i, place in enumerate(at):
            start = place - place % arity
            siblings[i] += [h for j, h in enumerate(level[start:start + arity], start) if j != place]
            at[i] = place // arity
        level = [sha(*level[i:i + arity]) for i in range(0, len(level), arity)]
    return level[0], siblings


def expected(rows, arity):
    groups = defaultdict(list)
    for doc, text, source, *_ in rows:
        groups[source].append((doc is not None, doc or 0, leaf_of(doc, source, text), doc))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf, _ in sorted(groups[g], key=lambda r: r[:3])], arity) for g in names}
    root, above = tree([trees[g][0] for g in names], arity)
    return sorted((repr(doc), leaf, trees[g][0], root, "".join(own + above[i]))
                  for i, g in enumerate(names)
                  for (*_, leaf, doc), own in zip(sorted(groups[g], key=lambda r: r[:3]), trees[g][1]))


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_are_those_of_a_tree_built_by_hand(docs, rows, arity):
    found = merkle_proofs(docs, "doc_id", "source", row_hash("doc_id", "source", "text"), arity=arity)
    siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
    got = found.select("doc_id", "leaf", "subroot", "root", siblings, folded("leaf", "proof").alias("again")).collect()
    assert sorted((repr(r[0]), *r[1:5]) for r in got) == expected(rows, arity)
    assert all(r["again"] == r["root"] for r in got)


def test_a_changed_row_no_longer_gives_the_root(docs):
    changed = F.col("doc_id") == 7
    presented = row_hash("doc_id", F.when(changed, "something else").otherwise(F.col("text")))
    found = merkle_proofs(docs, "doc_id", "source", row_hash("doc_id", "text"), {"presented": presented})
    wrong = found.where(folded("presented", "proof") != F.col("root")).collect()
    assert [r["doc_id"] for r in wrong] == [7]


def test_one_row_is_its_own_root_and_no_rows_have_none(docs, nothing):
    one = merkle_proofs(docs.where("doc_id = 3"), "doc_id", "source", row_hash("text")).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof"] == []
    assert merkle_proofs(nothing, "doc_id", "source", row_hash("text")).count() == 0
