"""Running a per-text function over whole documents in Arrow batches.

Texts reach the function as UTF-8 bytes.  Batches are cut by their size in
bytes, not only by row count, so one task's memory follows the longest single
text and not the number of long texts that happen to lie together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 19


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
           ) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text."""
    texts = batch.column(column).cast(pa.binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
        if end > start:
            yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def add_text_columns(df: DataFrame, text: str, fields: list[T.StructField],
                     compute: Callable[[list[bytes | None], pa.RecordBatch], list[pa.Array]],
                     max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append columns computed from a text column, in one pass without a shuffle.

    ``compute`` gets the texts of some rows, about ``max_bytes`` in all, and the
    rows themselves, and returns one array per field.
    A column of the input with the same name as a new field is replaced.
    """
    names = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in names]
    out = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, text, max_bytes):
                columns = [rows.column(f.name) for f in kept] + compute(texts, rows)
                yield pa.RecordBatch.from_arrays(columns, names=out)

    return df.mapInArrow(run, T.StructType(kept + fields))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
