"""NumPy and Arrow helpers for executor-side code.

Ragged data is stored as a flat array of values plus offsets: row ``i`` is
``values[offsets[i]:offsets[i+1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 1024**2


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash integers to ``uint64`` with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


def counts_to_offsets(counts: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def index_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(False), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each row into a binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [*buffers, pa.py_buffer(values)]
    )


def from_blobs(blobs: pa.BinaryArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    rows = blobs.to_pylist()
    values = np.frombuffer(b"".join(rows), dtype)
    return values, counts_to_offsets([len(row) for row in rows]) // values.itemsize


def split_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of ``column`` each, to bound task memory."""
    for batch in batches:
        byte_offsets = counts_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // CHUNK_BYTES)):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain the freed memory, so NumPy could not reuse it.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_offsets(keys)[-2]
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
