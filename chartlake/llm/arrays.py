"""Arrow and NumPy helpers for vectorized text processing in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Intermediate arrays are many times larger than the text and are fastest when they fit in cache.
SLICE_BYTES = 2**20


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each weighing at most `limit` excluding its last row."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    split_points = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(weights)])
    ]


def slice_by_text_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split an array of non-null texts into slices of about `slice_bytes` bytes."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), slice_bytes)


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `kernel` to slices of texts in an Arrow UDF, giving one `return_type` value per text.

    The kernel receives a list of whole UTF-8 texts (null as empty) and one array per extra column.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            texts, *extra_arrays = columns if isinstance(columns, tuple) else [columns]
            for row_slice in slice_by_text_size(texts, slice_bytes):
                yield kernel(
                    texts[row_slice].to_pylist(),
                    *(array[row_slice] for array in extra_arrays),
                )

    return arrow_udf(apply, return_type)(
        coalesce(text, lit("")).cast("binary"), *extra_columns
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup batches sorted by integer key columns so that no key spans two output tables."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        run_starts = find_run_starts(*(buffer[name].to_numpy() for name in key_columns))
        if len(run_starts) > 1:
            yield buffer[: run_starts[-1]]
            buffer = buffer[run_starts[-1] :]
    if buffer:
        yield buffer


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and each row where any column's value changes."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start.nonzero()[0]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + count)` into parallel (range index, value) arrays."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(counts) - counts))[range_indices],
    )


def build_struct_lists(
    rows: int, row_indices: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into `rows` lists, given each struct's row index in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)
