"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices_to_offsets(row_indices: np.ndarray, row_count: int) -> np.ndarray:
    """Return the row offsets for values sorted by ``row_indices``."""
    return lengths_to_offsets(np.bincount(row_indices, minlength=row_count))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first position and wherever any key differs from its previous value."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(
    values: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a 64-bit hash of the ``window_size`` values beginning at each start index."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        hashes = mix64(
            hashes
            + _GOLDEN_GAMMA
            + values[starts + offset].astype(np.uint64, copy=False)
        )
    return hashes


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix. The row width must be a multiple of eight."""
    hashes = np.zeros(len(rows), np.uint64)
    for words in np.ascontiguousarray(rows).view(np.uint64).T:
        hashes = mix64(hashes + words)
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components connected by the given edges (union-find). Each label is the component's smallest node."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(-1, width)
