"""NumPy and Arrow helpers for ragged arrays, stored as variable-length runs concatenated in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers. Each `seed` gives a different hash function."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def run_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each run, or zero for an empty run."""
    sums = np.zeros(len(lengths), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into balanced [start, end) ranges. A range may exceed `limit` by at most its last item's size."""
    offsets = run_offsets(sizes)
    num_splits = offsets[-1] // limit + 1
    starts, _ = runs(offsets[:-1] // (offsets[-1] // num_splits + 1))
    return pairwise([*starts.tolist(), len(sizes)])


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run, sharing memory with `values`."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets, pa.py_buffer(np.ascontiguousarray(values))],
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and per-element lengths of a string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if len(array) == 0:
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)
