"""Removing single rows from a table whose ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def numbered(docs: DataFrame) -> DataFrame:
    """`row, doc`: a number for each row, and its columns as a struct. Stored, so that a row keeps its number."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")


def without(rows: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The numbered rows as they were, except those that `unwanted` names in its column `row`."""
    return rows.join(stored(unwanted, "unwanted"), "row", "left_anti").select("doc.*")
