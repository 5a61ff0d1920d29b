"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .words import WORD


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, source: str, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """`totals` (one row per source, with `source_size`) with a `target` column: the words to take from each.

    The sources, by code point with null last, have the given weights in turn, and share the sum of all sizes
    by them. No target exceeds `max_repeats` times its source's size; what is cut off there goes to the other
    sources by weight. That makes every target the smaller of its limit and weight x level. With the sources
    in the order in which they reach their limits, the level is the largest of the shares that remain when all
    sources before one are at theirs. The sources are ordered in one task; they are a table of names and sums.
    """
    by_name = Window.orderBy(F.col(source).asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limited = (totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
               .withColumn("_limit", F.col("source_size") * float(max_repeats)))
    filling = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col(source).asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    rest = lambda total, part: F.sum(total).over(everything) - F.coalesce(F.sum(part).over(before), F.lit(0))
    shares = limited.withColumn("_share", rest("source_size", "_limit") / rest("_weight", "_weight"))
    level = F.max("_share").over(everything)
    return shares.withColumn("target", F.least("_limit", F.col("_weight") * level)).drop("_weight", "_limit", "_share")


def _drawn(id_col: str, seed: Column) -> Column:
    """A number from 0 to 1 that depends on the id and the seed alone."""
    return F.pmod(F.xxhash64(F.col(id_col), seed), F.lit(1 << 53)) / float(1 << 53)


def mixing_plan(docs: DataFrame, id_col: str, text: str, source: str, weights: Sequence[float] = (1, 2, 3),
                max_repeats: float = 3, seeds: int = 16) -> tuple[DataFrame, DataFrame]:
    """`id_col, source, size` of every document, and per source its size, target, repetition rate and seed.

    A document of a source with rate r is taken floor(r) times, and once more if a number drawn from its id and
    the seed is below the rest of r. The draws of `seeds` seeds are summed up per source, and the one that comes
    nearest to the target is used: one long document can otherwise move a small source far from it.
    """
    sizes = stored(docs.select(id_col, source, word_count(text).alias("size")), "sizes")
    totals = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    plan = source_targets(totals, source, weights, max_repeats) \
        .withColumn("rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
    plan = stored(plan, "targets")
    extra = [F.sum(F.when(_drawn(id_col, F.lit(s)) < F.col("rate") % 1, F.col("size")).otherwise(0)).alias(f"_{s}")
             for s in range(seeds)]
    taken = _with_plan(sizes, plan, source).groupBy(source).agg(*extra)
    taken = taken.select(F.col(source).alias("_source"),
                         F.array(*[F.struct(F.col(f"_{s}").alias("words"), F.lit(s).alias("seed"))
                                   for s in range(seeds)]).alias("_draws"))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.transform("_draws", lambda d: F.struct(F.abs(d["words"] - wanted), d["seed"].alias("seed"))))
    plan = plan.join(taken, plan[source].eqNullSafe(taken["_source"])).withColumn("seed", best["seed"]) \
        .drop("_source", "_draws")
    return sizes, stored(plan, "plan")


def _with_plan(docs: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """The plan is a small stored table; Spark broadcasts it if its files are below the broadcast threshold."""
    named = plan.withColumnRenamed(source, "_source")
    return docs.join(named, F.col(source).eqNullSafe(F.col("_source"))).drop("_source")


def copies(id_col: str) -> Column:
    """How often a document is taken, from the plan's columns `rate` and `seed`."""
    extra = F.when(_drawn(id_col, F.col("seed")) < F.col("rate") % 1, 1).otherwise(0)
    return (F.floor("rate") + extra).cast("int")


def documents_taken(docs: DataFrame, id_col: str, text: str, source: str, **options) -> DataFrame:
    """Per document: `id_col, size, source_size, target, taken`, where taken counts the words of all its copies.

    A null text has size 0; null sources form a source of their own. Rows that repeat an id share its draw. A
    source without words is taken 0 times. Without documents the result is empty.
    """
    sizes, plan = mixing_plan(docs, id_col, text, source, **options)
    return _with_plan(sizes, plan, source).select(
        id_col, "size", "source_size", "target", (F.col("size") * copies(id_col)).alias("taken"))


def mix_documents(docs: DataFrame, id_col: str, text: str, source: str, **options) -> DataFrame:
    """`docs` with every row as often as the mix takes it; the columns stay as they are."""
    _, plan = mixing_plan(docs, id_col, text, source, **options)
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col), F.col(source))
    times = F.array_repeat("_doc", copies(id_col))
    return _with_plan(packed, plan, source).select(F.inline(times)).select(docs.columns)
