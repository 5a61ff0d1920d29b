"""Comparing every row with the next one in an order, over any number of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def map_with_next(rows: DataFrame, order: list[Column], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """What `function` makes of the rows, each with the columns of the next row in `order`, named `next_<column>`.

    The last row is followed by the first, and a single row by itself. `function` gets consecutive rows and returns as many, with
    the columns of `schema`. Rows are dealt to tasks by ranges, and sorted there. Only the first and the last row of
    each task are written out, to be put together with those of the tasks beside it; which of two equal rows comes first is open.
    No rows give no rows.
    """
    columns = rows.columns
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in rows.schema)
    made = [c.split()[0] for c in schema.split(", ")]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = empty = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            first = table.slice(0, 1) if first is None else first
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            held = table.slice(len(table) - 1)
            found = function(_beside(table.slice(0, len(table) - 1), table.slice(1)))
            empty = found.slice(0, 0)
            nothing = {"_part": pa.nulls(len(found), pa.int32()), "_first": pa.nulls(len(found), _row(first).type), "_last": pa.nulls(len(found), _row(first).type)}
            yield from pa.table({**{c: found[c] for c in made}, **nothing}).to_batches()
        if first is not None:
            edges = {"_part": pa.array([TaskContext.get().partitionId()], pa.int32()), "_first": _row(first), "_last": _row(held)}
            yield from pa.table({**{c: pa.nulls(1, empty.schema.field(c).type) for c in made}, **edges}).to_batches()

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(compared, f"{schema}, _part int, _first struct<{fields}>, _last struct<{fields}>"), "compared")
    edges = found.where("_part is not null")
    parts = edges.select("_part")  # one number for each task
    beside = parts.select("_part", F.coalesce(F.lead("_part").over(Window.orderBy("_part")), F.min("_part").over(Window.partitionBy())).alias("_next"))
    firsts = edges.select(F.col("_part").alias("_next"), "_first")
    between = edges.select("_part", "_last").join(beside, "_part").join(firsts, "_next").select(
        *[F.col("_last")[c].alias(c) for c in columns], *[F.col("_first")[c].alias(f"next_{c}") for c in columns])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # these rows don't follow one another
                yield from function(pa.Table.from_batches([batch.slice(i, 1)])).select(made).to_batches()

    return found.where("_part is null").select(*made).union(between.mapInArrow(joined, schema))


def _beside(rows: pa.Table, following: pa.Table) -> pa.Table:
    return pa.table({**{c: rows[c] for c in rows.column_names}, **{f"next_{c}": following[c] for c in following.column_names}})


def _row(table: pa.Table) -> pa.Array:
    """The only row of a table as one value."""
    return table.to_struct_array().combine_chunks()
