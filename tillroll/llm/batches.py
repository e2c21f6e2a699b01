"""Helpers for processing Arrow batches as flat NumPy arrays, sliced to bound Python worker memory.

Variable-length rows are represented as one flat array plus `offsets`: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillroll.session import ship_library

SLICE_BYTES = 4 * 1024 * 1024


def text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on about `slice_bytes` of whole texts at a time.

    Null texts are passed as empty strings. Additional columns are sliced with the texts. Results
    are yielded per slice, so neither Python nor the JVM buffers the results of a whole batch.
    """

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            # A single input column is passed as an array, not as a one-element tuple.
            texts, *extra_cols = batch if isinstance(batch, tuple) else [batch]
            for chunk in text_slices(texts, slice_bytes):
                yield func(
                    texts[chunk].fill_null(""),
                    *(column[chunk] for column in extra_cols)
                )
            # Workers are reused across tasks, and the pool would retain its peak allocation.
            pa.default_memory_pool().release_unused()

    ship_library(spark)
    # Prevent filter pushdown on the result, which would evaluate the UDF twice per text.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into consecutive slices of about `target_bytes` each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed `target_size` by at most their last row."""
    offsets = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, offsets, offsets[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all `keys` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values, ascending. Sorting is several times faster than `np.unique`."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def find_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search for `keys`, returning each match's index in `keys` and in `sorted_keys`."""
    positions = np.searchsorted(sorted_keys, keys)
    matched = np.flatnonzero(positions < len(sorted_keys))
    matched = matched[sorted_keys[positions[matched]] == keys[matched]]
    return matched, positions[matched]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and row offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
