"""Arrow batches in, Arrow batches out: the shape every Python step takes."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def slices(batch: pa.RecordBatch, max_bytes: int | None):
    """The batch in runs of rows of about ``max_bytes``, at least one row each."""
    rows = batch.num_rows
    if max_bytes and batch.nbytes > max_bytes:
        rows = max(1, rows * max_bytes // batch.nbytes)
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows or 1))


def map_batches(rows: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]],
                schema: str, max_bytes: int | None = None) -> DataFrame:
    """Apply a function to each Arrow batch of ``rows``.

    ``start`` runs once per task and returns the function, which maps a batch
    to a dict of columns (lists or Arrow arrays) of ``schema``. Tasks keep no
    state that a rerun would miss, so lost executors cost only their tasks.
    ``max_bytes`` cuts batches, where results take much memory beside them.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        step = start()
        for batch in batches:
            for part in slices(batch, max_bytes):
                columns = step(part)
                yield pa.RecordBatch.from_arrays(
                    [column if isinstance(column, pa.Array) else pa.array(column, field.type)
                     for field, column in ((f, columns[f.name]) for f in arrow_schema)],
                    schema=arrow_schema)

    return rows.mapInArrow(run, schema)


def keep_rows(rows: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], list[bool]]],
              max_bytes: int | None = None) -> DataFrame:
    """The rows, with all their columns, for which a function of each Arrow
    batch is true. Nothing is joined or shuffled. ``max_bytes`` cuts batches."""
    def run(batches):
        step = start()
        for batch in batches:
            for part in slices(batch, max_bytes):
                yield part.filter(pa.array(step(part), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)
