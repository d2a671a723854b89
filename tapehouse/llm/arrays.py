"""NumPy utilities for hashing and ragged arrays. A ragged array is stored as flat values plus segment offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash of each integer using the SplitMix64 permutation."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence within its segment."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning new values and offsets. `values` is sorted in place."""
    unique_indices = np.flatnonzero(sort_segments(values, offsets))
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashLookup:
    """Binary search over a sorted table of well-distributed hashes. A bitmap prefilter skips most misses."""

    _SHIFT = 42

    def __init__(self, table: np.ndarray):
        self.table = table
        self._occupied = np.zeros(1 << (64 - self._SHIFT), bool)
        self._occupied[table >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending indices of matches in `hashes` and their corresponding indices in the table."""
        candidate_indices = np.flatnonzero(
            self._occupied[(hashes >> self._SHIFT).view(np.int64)]
        )
        table_indices = np.searchsorted(self.table, hashes[candidate_indices]).clip(
            max=len(self.table) - 1
        )
        is_match = self.table[table_indices] == hashes[candidate_indices]
        return candidate_indices[is_match], table_indices[is_match]
