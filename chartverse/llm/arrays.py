"""NumPy helpers for ragged arrays, stored as a flat array of values split into consecutive runs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run. Empty runs sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total weight exceeds ``limit`` by at most their last element's weight."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(weights)[:-1] // limit).tolist()
        )
    ]


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(targets.shape, -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


class SortedHashes:
    """Index of distinct 64-bit hashes in ascending order, for workloads with far more lookups than hashes.

    Hashes are uniformly distributed, so bucketing by their leading bits locates a hash within one or two probes.
    This is several times faster than a binary search.
    """

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._shift = 64 - bits
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        self._firsts = sizes_to_offsets(
            np.bincount(self._slots(hashes), minlength=1 << bits)
        ).astype(np.int32)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target hash, or -1 if it is missing."""
        indices = self._firsts.take(self._slots(targets)).astype(np.intp)
        pending = np.flatnonzero(self._hashes.take(indices) < targets)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes.take(indices[pending]) < targets[pending]]
        found = (self._hashes.take(indices) == targets) & (
            indices < len(self._hashes) - 1
        )
        return np.where(found, indices, -1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_buffers(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the offsets and bytes of a string array that has no nulls. Inverse of ``binary_array``."""
    if not len(strings):
        return np.zeros(1, np.int64), b""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return offsets - offsets[0], (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    )
