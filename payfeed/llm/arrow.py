"""Row-wise text work inside Arrow batches.

Spark hands each Python worker a stream of Arrow batches. The helper below
reads one value at a time out of the batch, so a worker never holds a whole
batch as Python objects, and appends the computed columns to the batch's own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def append_columns(df: DataFrame, text_col: str, fields: T.StructType,
                   make: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """`df` with the columns `fields`, computed from the text of each row.

    `make` runs once per task and returns the function of one text, so tables
    it needs are built once. Columns of `df` named like a new one are replaced."""
    names = set(fields.fieldNames())
    kept = df.select(*[f"`{c}`" for c in df.columns if c not in names or c == text_col])
    carried = [f for f in kept.schema.fields if f.name not in names]
    schema = T.StructType(carried + fields.fields)
    arrow_types = [f.type for f in to_arrow_schema(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            rows = [compute(value.as_py()) for value in texts]
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in carried]
            columns += [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(arrow_types)]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return kept.mapInArrow(run, schema)
