"""NumPy access to the UTF-8 bytes of Arrow text columns, without a Python object per text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xFF51AFD7ED558CCD)

#: Letters, digits, underscore and everything outside ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), 95, *range(97, 123), *range(128, 256)]] = True


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each starts (one entry more)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20,
           most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks of limited size; a longer text gets a block of its own."""
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(column)
        if pa.types.is_list(values.type):
            offsets = values.offsets.to_numpy().astype(np.int64) * 4
        else:
            _, offsets = bytes_of(values)
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
            end = min(max(end, start + 1), start + most_rows, len(batch))
            yield batch.slice(start, end - start)
            start = end


def add_columns(docs: DataFrame, text: Column, fields: str,
                compute: Callable[[pa.Array], list[pa.Array]], most_bytes: int = 1 << 20,
                most_rows: int = 4096, keep: list[str] | None = None) -> DataFrame:
    """``docs`` plus the columns ``fields``, which ``compute`` derives from blocks of ``text``,
    a column of texts or of lists of numbers.

    Input columns with one of the new names are replaced. Where ``keep`` is given, only those input
    columns are returned, and the others are not sent to Python.
    """
    added = T.StructType.fromDDL(fields)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    fixed = F.struct(F.lit(0).alias("none"), *[F.col(c) for c in kept])
    rows = docs.select(fixed.alias("row"), text.alias("text"))
    schema = T.StructType([rows.schema["row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", most_bytes, most_rows):
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), *compute(block.column("text"))],
                names=["row", *(f.name for f in added.fields)])

    return rows.mapInArrow(run, schema).select(
        *[F.col("row").getField(c).alias(c) for c in kept], *added.names)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word runs over the end of a text."""
    inside = WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    return starts, ends


class SpanHasher:
    """64-bit hashes of spans of ``data`` that depend on the spans' bytes alone."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])
        self.inverse = np.full(n + 1, INVERSE, np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * MIX
    return h ^ (h >> np.uint64(29))
