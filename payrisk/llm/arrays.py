"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets.

``bounds`` holds the ``n_rows + 1`` offsets: row ``i`` spans ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of every position in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_row_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row index of each given position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one flat array of positions."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_flags_per_row(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up values in a sorted array, returning a membership mask and the index of each match."""
    indices = np.searchsorted(sorted_keys, values)
    found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(29)
    values *= _GOLDEN_RATIO
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` 64-bit values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += values[offset : offset + n_windows]
    return mix64(hashes)


def hash_row_windows(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the windows that do not cross a row boundary, returning the hashes and their row bounds."""
    hashes = hash_windows(values, width)
    crossing_starts = (bounds[1:, None] - np.arange(1, width)).ravel()
    within_row = np.ones(len(hashes), bool)
    within_row[
        crossing_starts[(crossing_starts >= 0) & (crossing_starts < len(hashes))]
    ] = False
    return hashes[within_row], lengths_to_bounds(
        np.maximum(np.diff(bounds) - width + 1, 0)
    )


def build_list_array(
    row_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Build an Arrow array with one list per row. Values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
