"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "subcycle", shuffle_partitions: int | None = None,
                  **conf: str) -> SparkSession:
    """A session with UTC time, adaptive execution and the UI off; extra settings pass through."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    utc(spark)
    return spark


def utc(spark: SparkSession) -> SparkSession:
    """All event times are UTC instants; days, months and ISO text are computed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    When it is unset on a local master, a fresh folder is made and set, so tests run anywhere; on a
    cluster an unset folder is an error, since local folders are not shared between executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="subcycle-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes: the folder given, else a fresh folder for this run under the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write `df` once to a fresh folder under the shared folder and read it back.

    This cuts the lineage: later uses read the rows instead of computing them again, and a lost executor
    costs no more than the tasks it was running. `options` are those of Parquet files.
    """
    path = output_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
