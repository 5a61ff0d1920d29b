"""Skew-safe ranking and exact percentiles against plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from subcycle.operators.ordering import exact_percentiles, global_rank, keep_where


def test_global_rank_numbers_each_group_in_order(spark):
    rnd = random.Random(3)
    # One hot group holding most rows, a few small ones and a NULL group.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randrange(1000), i)
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(7)
    got = {r["id"]: r["rank"] for r in global_rank(df, ["g"], ["t", "id"], "rank").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_global_rank_loses_no_row_over_many_partitions(spark):
    """A million rows with a payload column over 16 shuffle partitions: each once, ranks 1 to n per group."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        df = spark.range(1_000_000).select("id", (F.col("id") % 7 % 3).alias("g"), F.xxhash64("id").alias("t"),
                                           F.concat(F.lit("payload "), F.col("id")).alias("extra"))
        ranked = global_rank(df, ["g"], ["t", "id"], "rank")
        got = ranked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("rank").alias("ranks"),
                                      F.countDistinct("extra").alias("rows"), F.max("rank").alias("last")).collect()
        assert sum(r["n"] for r in got) == 1_000_000
        assert all(r["n"] == r["ranks"] == r["rows"] == r["last"] for r in got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_exact_percentiles_match_linear_interpolation(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", None]), rnd.lognormvariate(5, 1)) for _ in range(500)] + [("single", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: (r["p50"], r["p99"]) for r in
           exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([r[1] for r in rows if r[0] == g])
        want = (np.percentile(vals, 50, method="linear"), np.percentile(vals, 99, method="linear"))
        assert np.allclose(got[g], want)


def test_percentiles_of_close_and_far_values(spark):
    """Few bins, and values that differ in the last bit, by many magnitudes or not at all."""
    rows = [("near", np.nextafter(1.0, 2.0)), ("near", 1.0), ("near", 1.0), ("near", np.nextafter(1.0, 0.0))]
    rows += [("far", v) for v in (-1e300, -5.0, 0.0, 1e-300, 2e-300, 3.0, 1e300)] + [("same", 4.0)] * 9 + [("none", None)]
    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double").repartition(3)
    got = {r["g"]: (r["low"], r["mid"], r["top"]) for r in
           exact_percentiles(df, ["g"], "v", {"low": 0.0, "mid": 0.5, "top": 1.0}, bins=3).collect()}
    assert got == {"near": (np.nextafter(1.0, 0.0), 1.0, np.nextafter(1.0, 2.0)), "far": (-1e300, 1e-300, 1e300),
                   "same": (4.0, 4.0, 4.0)}


def test_keep_where_keeps_flagged_rows(spark):
    df = spark.range(10).withColumn("keep", F.col("id") % 3 == 0)
    assert sorted(r["id"] for r in keep_where(df, "keep").collect()) == [0, 3, 6, 9]
