"""Reading the input tables with declared schemas, and writing versioned tables with a commit marker.

Every write of a version goes to a new folder `<root>/<name>/v=<version>/<attempt>/`. The marker
`<root>/<name>/_COMMITTED/<version>` names that folder and is replaced after the data is complete, so readers see
the old rows or the new ones, also while a version is written again or if that fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table by name, read with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_version(df: DataFrame, root: str, name: str, version: str, partition_by: list[str] | None = None
                  ) -> str:
    """Write `df` as one version of a table, then commit it, and return its folder."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{name}/v={version}/{attempt}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, root, name, version, attempt)
    return path


def commit(spark: SparkSession, root: str, name: str, version: str, text: str) -> None:
    """Put `text` into a version's marker, replacing an earlier one in one step."""
    marker = f"{root.rstrip('/')}/{name}/_COMMITTED/{version}"
    fs, ready = _fs(spark, f"{marker}.{uuid.uuid4().hex}.tmp")
    out = fs.create(ready, True)
    out.write(text.encode())
    out.close()
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(ready.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(ready, jvm.org.apache.hadoop.fs.Path(marker), options)


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    folder = f"{root.rstrip('/')}/{name}/_COMMITTED"
    if not _exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    return sorted(n for s in fs.listStatus(p) if not (n := s.getPath().getName()).endswith(".tmp"))


def committed_text(spark: SparkSession, root: str, name: str, version: str) -> str:
    """What a committed version's marker holds."""
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{name}/_COMMITTED/{version}")
    file = fs.open(marker)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    file.close()
    return text


def version_path(spark: SparkSession, root: str, name: str, version: str) -> str:
    """The folder that a committed version's marker names."""
    return f"{root.rstrip('/')}/{name}/v={version}/{committed_text(spark, root, name, version)}"


def publish_once(df: DataFrame, folder: str, **options: str) -> None:
    """Write `df` so that `folder` appears complete or not at all. If it is there already, it stays as it is.

    `options` are those of Parquet files.
    """
    spark = df.sparkSession
    if _exists(spark, folder):
        return
    parent, name = folder.rstrip("/").rsplit("/", 1)
    ready = f"{parent}/_{name}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(ready)
    fs, source = _fs(spark, ready)
    fs.rename(source, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))


def read_version(spark: SparkSession, root: str, name: str, schema: str, version: str | None = None
                 ) -> DataFrame:
    """A committed version of a table (the newest when none is named)."""
    versions = committed_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no committed version of {name} under {root}")
    chosen = version or versions[-1]
    if chosen not in versions:
        raise FileNotFoundError(f"version {chosen} of {name} is not committed")
    return spark.read.schema(schema).parquet(version_path(spark, root, name, chosen))
