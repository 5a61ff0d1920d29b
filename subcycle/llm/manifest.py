"""A Merkle tree over a dataset: one root that changes with any row, and a short proof for each row.

Every hash is the lower-case hex SHA-256 of its inputs joined, where hashes are joined as hex text. A group's leaves
stand in the order of their ids. Every `arity` consecutive nodes become their common hash, also a last run of fewer or
of one, until one node is left; the groups' last nodes, in the groups' order, are joined likewise into the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_rank
from ..session import stored

NODE = ["_group", "_place"]


def row_hash(*columns: Column | str) -> Column:
    """A row's hash: of each value `-` if it is null, else its length in UTF-8 bytes, a colon and the value as text."""
    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(part, columns)), 256)


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add `_before` and `_after`: the hashes of the nodes that share a run with each node, on either side of it.

    A node finds each sibling by its place, which follows from the node's own: for pairs the last bit differs, for
    longer runs it is so many slots further, starting again at the run's first slot.
    """
    slot, sides = F.col("_place") % arity, {"_before": [], "_after": []}
    found = nodes
    for step in range(1, arity):
        place = F.col("_place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("_place") - slot + (slot + step) % arity
        siblings = nodes.select("_group", F.col("_place").alias("_at"), F.col("_hash").alias(f"_sibling{step}"))
        found = found.withColumn("_at", place).join(siblings, ["_group", "_at"], "left").drop("_at")
        sibling = F.coalesce(f"_sibling{step}", F.lit(""))
        sides["_before"].append(F.when(slot + step >= arity, sibling).otherwise(""))
        sides["_after"].append(F.when(slot + step < arity, sibling).otherwise(""))
    return found.select(*nodes.columns, *[F.concat(*parts).alias(side) for side, parts in sides.items()])


def _grow(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The levels of each group's tree from the leaves up, with siblings, and for each level the roots it holds.

    `nodes` hold `_group`, `_place`, `_count` (the nodes of their group) and `_hash`, and may hold further columns.
    """
    largest = nodes.agg(F.max("_count")).first()[0] or 0
    levels, roots = [], []
    while largest > 1:
        roots.append(nodes.where("_count = 1"))
        level = stored(with_siblings(nodes.where("_count > 1"), arity), "hash-level")
        levels.append(level)
        nodes = level.where(F.col("_place") % arity == 0).select(
            "_group", F.floor(F.col("_place") / arity).alias("_place"), F.ceil(F.col("_count") / arity).alias("_count"),
            F.sha2(F.concat("_hash", "_after"), 256).alias("_hash"))
        largest = -(-largest // arity)
    return levels, [*roots, nodes]


def _prove(levels: list[DataFrame], roots: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """The leaves with `_proof`: the siblings at every level, from the leaf's to those `above` its group's root."""
    kept = [c for c in roots[0].columns if c not in (*NODE, "_count", "_hash")]
    proven = None
    for height in range(len(roots) - 1, -1, -1):
        own = kept if height == 0 else []
        tops = roots[height].join(above, "_group").select(*NODE, "_hash", *own, *above.drop("_group").columns)
        if proven is not None:
            parents = proven.select("_group", F.col("_place").alias("_parent"), *above.drop("_group").columns)
            below = levels[height].withColumn("_parent", F.floor(F.col("_place") / arity)).join(parents, ["_group", "_parent"])
            step = F.array(F.struct(F.col("_before").alias("before"), F.col("_after").alias("after")))
            below = below.withColumn("_proof", F.concat(step, "_proof"))
            tops = tops.unionByName(below.select(*tops.columns))
        proven = tops
    return proven


def merkle_proofs(rows: DataFrame, id_col: str, group: str, leaf: Column, keep: dict[str, Column] | None = None,
                  arity: int = 2) -> DataFrame:
    """`id_col, leaf, subroot, root, proof` for every row, and the columns of `keep`, computed from the row.

    `leaf` is the hash of a row (see `row_hash`), `subroot` that of its group. `proof` is an array with the hashes
    `before` and `after` the row's node at each level, from which `folded` gets the root. Groups are ordered by their
    bytes, null first, and a null group is one like any other. Rows with equal or null ids are ordered by their hashes;
    null ids come first. A row that is its group's only one has no siblings there. An empty table has no root and gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = rows.select(F.col(id_col).alias("_id"), key.alias("_group"), leaf.alias("_hash"),
                         *[c.alias(f"_kept_{name}") for name, c in (keep or {}).items()])
    leaves = global_rank(leaves, ["_group"], ["_id", "_hash"], "_rank")
    counts = leaves.groupBy("_group").agg(F.max("_rank").alias("_count"))
    leaves = stored(leaves.join(counts, "_group").withColumn("_place", F.col("_rank") - 1).drop("_rank"), "leaves")
    levels, roots = _grow(leaves, arity)

    tops = roots[0].select("_group", "_hash")
    for more in roots[1:]:
        tops = tops.union(more.select("_group", "_hash"))
    tops = global_rank(tops.select(F.lit("all").alias("_all"), F.col("_group").alias("_name"), "_hash"), ["_all"], ["_name"], "_rank")
    tops = stored(tops.select(F.col("_all").alias("_group"), (F.col("_rank") - 1).alias("_place"), "_hash",
                              "_name", F.col("_hash").alias("_subroot")), "group-roots")
    top_levels, top_roots = _grow(tops.withColumn("_count", F.lit(tops.count())), arity)
    root = top_roots[-1].select("_group", F.col("_hash").alias("_root"), F.array().cast("array<struct<before:string,after:string>>").alias("_proof"))
    above = _prove(top_levels, top_roots, root, arity).select(F.col("_name").alias("_group"), "_subroot", "_root", "_proof")

    proven = _prove(levels, roots, stored(above, "group-proofs"), arity)
    return proven.select(F.col("_id").alias(id_col), F.col("_hash").alias("leaf"), F.col("_subroot").alias("subroot"),
                         F.col("_root").alias("root"), F.col("_proof").alias("proof"),
                         *[F.col(f"_kept_{name}").alias(name) for name in keep or {}])


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the siblings of its `proof` give. It equals the dataset's root only for the row proven."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
