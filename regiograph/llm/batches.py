"""Columns computed from Arrow batches, one bounded slice of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Text held by one slice of a batch, unless a single row holds more.
SLICE_BYTES = 4 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text stays within ``size`` bytes."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > size:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def with_text_column(df: DataFrame, text: str, name: str, kind: T.DataType,
                     make: Callable[[], Callable[[list[str | None]], list]]) -> DataFrame:
    """Add column ``name``, computed from the texts of whole slices of rows.

    ``make`` runs once in each task and returns the function that turns a list
    of texts into as many values.  The other columns pass through unchanged."""
    schema = T.StructType([*df.schema.fields, T.StructField(name, kind)])
    arrow_kind = to_arrow_type(kind)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                values = compute(part.column(text).to_pylist())
                added = pa.array(values, arrow_kind)
                yield pa.RecordBatch.from_arrays([*part.columns, added], names=names)

    return df.mapInArrow(run, schema)
