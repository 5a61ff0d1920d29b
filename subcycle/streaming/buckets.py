"""Tables that micro-batches can change in part.

Rows are dealt over buckets by the hash of a key. A version is a marker that names the folders holding each bucket; a new
one writes the buckets that change and takes over the names of the others. So a micro-batch reads and writes what it
touches, readers see a whole version, and a batch that runs again replaces its own version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.tables import commit, committed_text, committed_versions

MOST_FOLDERS = 16
HASH = "hash"


class Buckets:
    """A table under `root`, dealt over `count` buckets by its `key` columns, none of which is null.

    Choose `count` so that a bucket has some hundred megabytes. It is kept in the markers and can't change afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: list[str], schema: str | StructType, count: int = 64):
        self.spark, self.root, self.name, self.key, self.count = spark, root.rstrip("/"), name, key, count
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def bucket(self) -> Column:
        """By the hash that also deals rows to tasks, so a task of rows grouped by the key holds few buckets."""
        return F.pmod(F.hash(*self.key), F.lit(self.count)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of `rows`."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def folders(self, before: str | None = None) -> dict[int, list[str]]:
        """The folders of each bucket in the newest version, or the newest one older than `before`."""
        versions = [v for v in committed_versions(self.spark, self.root, self.name) if before is None or v < before]
        if not versions:
            return {}
        marker = json.loads(committed_text(self.spark, self.root, self.name, versions[-1]))
        if marker["count"] != self.count:
            raise ValueError(f"{self.name} has {marker['count']} buckets, not {self.count}")
        if marker.get("by") != HASH:
            raise ValueError(f"{self.name} was dealt over its buckets by another hash")
        return {int(b): folders for b, folders in marker["folders"].items()}

    def read(self, before: str | None = None, only: list[int] | None = None) -> DataFrame:
        """The rows of a version (see `folders`), or those of some of its buckets."""
        folders = self.folders(before)
        paths = [f"{self.root}/{self.name}/{f}" for b in (folders if only is None else only) for f in folders.get(b, ())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, version: str, only: list[int], grouped: bool = False) -> None:
        """Make a version in which the buckets `only` hold `rows` and all others what they held before.

        Rows that come `grouped` by the key, as from a join on it, are written by the tasks that have them.
        """
        self._write(rows, version, {b: f for b, f in self.folders(version).items() if b not in set(only)}, grouped)

    def add_new(self, rows: DataFrame, version: str) -> DataFrame:
        """Make a version with the rows whose key isn't there yet, and return these. Of equal keys the smallest row is taken.

        A bucket of many folders is written anew as a whole.
        """
        others = [c for c in rows.columns if c not in self.key]
        rows = rows.groupBy(*self.key).agg(F.min(F.struct(*others)).alias("_row")).select(*self.key, "_row.*")
        touched, folders = self.touched(rows), self.folders(version)
        fresh = rows.join(self.read(version, touched).select(*self.key), self.key, "left_anti").select(rows.columns)
        written = self._write(fresh, version, folders)
        full = [b for b in touched if len(folders.get(b, ())) >= MOST_FOLDERS]
        if full:
            self._write(self.read(only=full), version, {b: f for b, f in self.folders().items() if b not in full})
        return self.spark.read.schema(self.schema).parquet(written)

    def _write(self, rows: DataFrame, version: str, others: dict[int, list[str]], grouped: bool = False) -> str:
        """Write `rows` beside the folders of `others`, commit them together as a version, and return the rows' folder."""
        folder = f"data/{version}-{uuid.uuid4().hex}"
        path = f"{self.root}/{self.name}/{folder}"
        dealt = rows.withColumn("_bucket", self.bucket())
        dealt = dealt if grouped else dealt.hint("rebalance", "_bucket")
        dealt.write.partitionBy("_bucket").option("compression", "zstd").parquet(path)
        dealt_schema = StructType([*self.schema.fields, StructField("_bucket", IntegerType())])
        held = [r[0] for r in self.spark.read.schema(dealt_schema).parquet(path).select("_bucket").distinct().collect()]
        folders = {b: list(f) for b, f in others.items()}
        for b in held:
            folders.setdefault(b, []).append(f"{folder}/_bucket={b}")
        commit(self.spark, self.root, self.name, version, json.dumps({"count": self.count, "by": HASH, "folders": folders}))
        return path
