"""Ragged arrays backed by flat NumPy arrays, for vectorized processing of document batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last item, is at most ``limit``."""
    for start, end in pairwise(find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit)):
        yield slice(start, end)


class Lists(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls(
            np.asarray(pc.list_flatten(lists)),
            sizes_to_offsets(np.asarray(pc.list_value_length(lists))),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self.bounds) - 1, np.result_type(self.values, np.int64))
        non_empty = self.sizes() > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Lists":
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Lists(self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes))

    def followed_by(self, other: "Lists") -> "Lists":
        return Lists(
            np.append(self.values, other.values),
            np.append(self.bounds, other.bounds[1:] + self.bounds[-1]),
        )


class HashSet:
    """A set of well-distributed hashes. A bitmap of their low bits rejects most non-members before binary search."""

    def __init__(self, members: np.ndarray):
        sorted_members = np.sort(members)
        self.members = sorted_members[find_run_offsets(sorted_members)[:-1]]
        self._mask = (1 << min(len(self.members).bit_length() + 5, 24)) - 1
        self._possible = np.zeros(self._mask + 1, bool)
        self._possible[self.members & self._mask] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values that are in the set, and their ranks in the sorted ``members``."""
        candidate_indices = np.flatnonzero(self._possible.take(values & self._mask))
        ranks = np.searchsorted(self.members, values[candidate_indices])
        is_match = self.members.take(ranks, mode="clip") == values[candidate_indices]
        return candidate_indices[is_match], ranks[is_match]

    def contains(self, values: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(values), bool)
        is_member[self.find(values)[0]] = True
        return is_member
