"""Each row with the next one, against a sorted list."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from subcycle.llm.following import map_with_next


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_each_row_meets_the_next_one(spark, n):
    def pairs(rows: pa.Table) -> pa.Table:
        both = [f"{a}>{b}" for a, b in zip(rows["v"].to_pylist(), rows["next_v"].to_pylist())]
        return pa.table({"k": rows["k"], "both": pa.array(both, pa.string())})

    keys = [3 * i if i else None for i in range(n)]
    random.Random(n).shuffle(keys)
    rows = spark.createDataFrame([(k, f"v{k}", 1) for k in keys], "k long, v string, next_v int").repartition(5).drop("next_v")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that several tasks have rows
    try:
        found = {r["k"]: r["both"] for r in map_with_next(rows, [F.desc("k")], pairs, "k long, both string").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = sorted(keys, key=lambda k: -1 if k is None else k, reverse=True)
    assert found == {k: f"v{k}>v{following}" for k, following in zip(order, order[1:] + order[:1])}
