"""Helpers for processing Arrow batches in size-bounded slices within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields lists of columns instead of batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def derive_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Iterable],
    ddl: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary column with the outputs of ``func``, whose schema is ``ddl``."""
    fields = [field for field in df.schema if field.name != column]

    def process_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, column, max_bytes):
            yield [*batch.drop_columns([column]).columns, *func(batch[column])]

    return map_batches(
        df, process_partition, StructType(fields + StructType.fromDDL(ddl).fields)
    )


def slice_batches(
    batches: Batches, column: str, max_bytes: int = MAX_SLICE_BYTES
) -> Batches:
    """Split batches into slices where ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        for start, end in chunk_ranges(byte_lengths(batch[column]), max_bytes):
            yield batch.slice(start, end - start)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return consecutive index ranges whose total sizes exceed ``limit`` by at most one item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // limit)
    return pairwise([*starts.tolist(), len(sizes)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
