"""Executor-side helpers for slicing Arrow batches by size and handling ragged arrays in NumPy."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text.
_SLICE_BYTES = 1 << 20

# The SplitMix64 generator's multipliers and increment.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_bounds(
    sizes: np.ndarray, limit: int = _SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return consecutive (start, stop) ranges that exceed `limit` by at most one row's size."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def slice_batches(batches: Batches, column: str, limit: int = _SLICE_BYTES) -> Batches:
    """Split batches into slices containing about `limit` bytes of `column`."""
    for batch in batches:
        for start, stop in slice_bounds(byte_lengths(batch[column]), limit):
            yield batch[start:stop]


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows already sorted by the integer `key` so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start or (
            buffered and len(keys) and buffered[-1][key][0].as_py() != keys[0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        if len(keys):
            buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def group_bounds(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the (start, stop) bounds of each run of equal keys."""
    return pairwise([*np.flatnonzero(changes(keys)).tolist(), len(keys)])


def slice_batch_by_group(batch: pa.RecordBatch, key: str, column: str) -> Batches:
    """Slice one batch sorted by `key` as `slice_batches` does, but without splitting a group."""
    offsets = np.append(np.flatnonzero(changes(batch[key].to_numpy())), len(batch))
    for start, stop in slice_bounds(
        np.add.reduceat(byte_lengths(batch[column]), offsets[:-1])
    ):
        yield batch[offsets[start] : offsets[stop]]
