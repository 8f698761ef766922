"""Arrow batches inside Python tasks: bounded slices, added columns, ids of equal rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text bytes that a task works on at once; a longer text makes a slice of its own.
SLICE_BYTES = 2 << 20


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def slices(batch: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch that hold about ``SLICE_BYTES`` of text each."""
    size = column(batch, text_col).nbytes
    texts = column(batch, text_col)
    if size <= SLICE_BYTES:
        yield batch
        return
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(df: DataFrame, text_col: str, added: list[T.StructField],
                 compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with columns computed from one text or binary column, slice by slice.

    Added columns replace columns of the same name (in any letter case).
    """
    names = {f.name.lower() for f in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    kept_names, new_names = [f.name for f in kept], [f.name for f in added]
    index = df.columns.index(text_col)
    kept_at = [df.columns.index(n) for n in kept_names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.names[index]):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept_at), *compute(part.column(index))],
                    names=[*kept_names, *new_names])

    return df.mapInArrow(run, T.StructType([*kept, *added]))
