"""Ordered numbering and exact percentiles without funnelling a group through one task.

`global_rank` numbers rows 1..n inside each group in a total order. Rows are range-partitioned on
(group, order), so a large group is split across many tasks, and stored with each row's task and place. Their
counts per (task, group) then give every task its starting offset. Both are read from the stored rows: computed
anew, the range boundaries could differ, and rows would be lost or numbered twice.

`exact_percentiles` needs no order: it counts values in ever finer bins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import stored


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column `flag` is true, as a generator rather than a filter.

    Catalyst pushes filters below projections by inlining them; for flags computed from a parsed JSON
    value that would repeat the parse inside the predicate. A generator keeps the flag computed once.
    """
    cols = [c for c in df.columns if c != flag]
    packed = F.array_compact(F.array(F.when(F.col(flag), F.struct(*[F.col(c) for c in cols]))))
    return df.select(F.inline(packed))


def global_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], name: str = "rank"
                ) -> DataFrame:
    """Add `name`: 1-based position of each row within its group, in the total order `order_cols`.

    Writes the ordered rows to the shared folder once.
    """
    ordered = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = stored(df.repartitionByRange(*[F.col(c) for c in group_cols], *ordered)
                    .sortWithinPartitions(*[F.col(c) for c in group_cols], *ordered)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    stats = ranged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stored(stats.withColumn("_base", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n"), "rank-offsets")
    return join_null_safe(ranged, stats, ["_pid", *group_cols]) \
        .withColumn(name, (F.col("_base") + F.col("_mid") - F.col("_first") + 1).cast("bigint")) \
        .drop("_pid", "_mid", "_first", "_base")


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], names: dict[str, str]) -> DataFrame:
    """Add the columns `names` of the row before each one in its group, under the names given; null for the first.

    Each row looks its neighbour up by its place (see `global_rank`), so a group may span any number of tasks. Rows of a
    null group have no neighbours.
    """
    ranked = global_rank(df, group_cols, order_cols, "_place")
    before = ranked.select(*group_cols, (F.col("_place") + 1).alias("_place"), *[F.col(c).alias(n) for c, n in names.items()])
    return ranked.join(before, [*group_cols, "_place"], "left").select(*df.columns, *names.values())


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on `cols` treating NULL keys as equal (a NULL group is a group); keeps the left key columns."""
    r = right.select(*[F.col(c).alias(f"_k_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_k_{c}" for c in cols])


def exact_percentiles(df: DataFrame, group_cols: list[str], value: str, ps: dict[str, float], bins: int = 4096) -> DataFrame:
    """Continuous percentiles per group: linear interpolation at position (n-1)p of the sorted values.

    Found by narrowing histograms: the values are counted in `bins` bins, and the bin that holds the wanted place is counted
    again in finer ones, until it holds a single value. Only counts are shuffled. Each pass, mostly two to four, reads `df`
    again, so store it if it is costly to compute. NULL values are ignored.
    """
    values = df.select(*group_cols, F.col(value).cast("double").alias("_x")).where("_x is not null")
    spans = values.groupBy(*group_cols).agg(F.count("*").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    wanted = []
    for name, p in ps.items():
        place = (F.col("_n") - 1) * F.lit(float(p))
        share = place - F.floor(place)
        wanted += [F.struct(F.lit(name).alias("name"), F.lit(up).alias("up"), share.alias("share"),
                            F.least(F.floor(place) + up, F.col("_n") - 1).alias("at")) for up in (0, 1)]
    # Each span of values knows the places wanted in it, counted from its smallest value.
    spans = spans.select(*group_cols, "_lo", "_hi", F.array(*wanted).alias("_wanted"))
    found = []
    while True:
        spans = stored(spans, "percentile-spans")
        found.append(spans.where("_lo = _hi"))
        wide = spans.where("_lo < _hi")
        if wide.isEmpty():
            break
        spans = _narrowed(values, wide, group_cols, bins)
    ends = reduce(DataFrame.union, found).select(*group_cols, F.col("_lo").alias("_x"), F.inline("_wanted"))
    pick = lambda name, up, c: F.max(F.when((F.col("name") == name) & (F.col("up") == up), F.col(c)))
    out = []
    for name in ps:
        low, high = pick(name, 0, "_x"), pick(name, 1, "_x")
        out.append((low + (high - low) * pick(name, 0, "share")).alias(name))
    return ends.groupBy(*group_cols).agg(*out)


def _narrowed(values: DataFrame, spans: DataFrame, group_cols: list[str], bins: int) -> DataFrame:
    """For each place wanted in `spans` the smallest and largest value of the bin that holds it."""
    x, lo, hi = F.col("_x"), F.col("_lo"), F.col("_hi")
    # The largest value has a bin of its own, so every span is split, however small or large its numbers are.
    at = F.when(x == hi, bins).otherwise(F.least(F.floor((x - lo) / (hi - lo) * bins), F.lit(bins - 1))).alias("_bin")
    counted = join_null_safe(values, spans, group_cols).where(x.between(lo, hi)) \
        .groupBy(*group_cols, "_wanted", at).agg(F.count("*").alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    earlier = Window.partitionBy(*group_cols, "_wanted").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    here = F.filter("_wanted", lambda w: (w["at"] >= F.col("_before")) & (w["at"] < F.col("_before") + F.col("_n")))
    return counted.select(*group_cols, "_lo", "_hi", F.transform(here, lambda w: w.withField("at", w["at"] - F.col("_before")))
                          .alias("_wanted")).where(F.size("_wanted") > 0)
