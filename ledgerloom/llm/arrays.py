"""Task-local helpers for ragged arrays, stored as a flat array of values plus offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the list that contains it."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), dtype=bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 well-mixed bits, using the constants of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from list lengths and flat values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths and flattened values of a numeric Arrow list array."""
    lengths = pc.list_value_length(column).fill_null(0)
    return lengths.to_numpy(), pc.list_flatten(column).to_numpy()


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def arrow_to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None, padding: int = 0
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, padding or truncating each row to `width`.

    `width` defaults to the length of the longest list.
    """
    lengths, values = from_list_array(column)
    width = int(lengths.max(initial=1)) if width is None else width
    if np.all(lengths == width):
        return values.reshape(len(lengths), width)
    matrix = np.full((len(lengths), width), padding, dtype=values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(0, lengths) < width
    ]
    return matrix


def iter_groups(
    table: pa.Table, *key_cols: str
) -> Iterator[tuple[tuple[int, ...], pa.Table]]:
    """Group a table by integer key columns and yield `(key, rows)` in ascending key order."""
    sorted_table = table.sort_by([(name, "ascending") for name in key_cols])
    key_arrays = [sorted_table[name].to_numpy() for name in key_cols]
    bounds = [*run_starts(*key_arrays).tolist(), len(sorted_table)]
    for start, stop in pairwise(bounds):
        yield tuple(int(key_array[start]) for key_array in key_arrays), sorted_table[
            start:stop
        ]
