"""Counts of outcomes per window of message time, while outcomes may still change.

The ingest writes, for each micro-batch, by how much the counts of each window changed. A stream over these changes emits
a window once, when no message of it is expected any more. A later event can still turn an outcome of long ago into
another; `window_counts` adds such corrections, and `corrections` lists the windows that need one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import STATS_SECONDS

COUNTS = ["applied", "duplicate", "rejected", "invalid", "total"]
CHANGES = f"window_start timestamp, {', '.join(f'{c} bigint' for c in COUNTS)}"


def changes(outcomes: list[tuple[DataFrame, int]]) -> DataFrame:
    """The changed counts of each window, from rows with `timestamp` and `outcome` that count 1 or, withdrawn, -1."""
    rows = None
    for found, sign in outcomes:
        part = found.select("timestamp", "outcome", F.lit(sign).cast("bigint").alias("_n"))
        rows = part if rows is None else rows.union(part)
    counted = [F.coalesce(F.sum(F.when(F.col("outcome") == c, F.col("_n"))), F.lit(0)).alias(c) for c in COUNTS[:-1]]
    summed = rows.groupBy(F.window("timestamp", f"{STATS_SECONDS} seconds")["start"].alias("window_start")).agg(*counted, F.sum("_n").alias("total"))
    return summed.where(" or ".join(f"{c} <> 0" for c in COUNTS))


def emit_windows(spark: SparkSession, root: str, delay: str = "1 hour") -> DataFrame:
    """Emit, each once, the windows of the ingest under `root` that ended more than `delay` before the newest one.

    Returns all windows emitted so far. The stream has its own checkpoint, so a restart repeats and leaves out none.
    """
    spark.createDataFrame([], CHANGES).write.mode("append").parquet(f"{root}/windows")
    found = spark.readStream.schema(CHANGES).parquet(f"{root}/changes/*").withWatermark("window_start", delay)
    counts = found.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in COUNTS])
    query = (counts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/windows")
             .option("checkpointLocation", f"{root}/_windows_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(CHANGES).parquet(f"{root}/windows")


def window_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of every window with a message, with all changes up to now."""
    found = spark.read.schema(CHANGES).parquet(f"{root}/changes/*")
    summed = found.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("total > 0")
    end = (F.col("window_start") + F.expr(f"interval {STATS_SECONDS} seconds")).alias("window_end")
    return summed.select("window_start", end, *COUNTS)


def corrections(spark: SparkSession, root: str) -> DataFrame:
    """The windows whose counts aren't those that were emitted: since changed, or not yet final."""
    emitted = spark.read.schema(CHANGES).parquet(f"{root}/windows")
    return window_counts(spark, root).join(emitted, ["window_start", *COUNTS], "left_anti")
