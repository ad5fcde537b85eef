"""Minimizers (Roberts et al., 2004): represent each window of a text by its lowest-hash substring, or anchor."""

import numpy as np

from cotejo.llm.arrays import GOLDEN_GAMMA, run_offsets, changes, mix64

# Number of windows hashed per batch, small enough for the intermediate arrays to fit in the CPU cache.
STRIDE = 1 << 15


def find_anchor_runs(
    content: np.ndarray, lengths: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor. `content` holds concatenated texts of `lengths` bytes.

    Returns each run's text index, the range [start, end) of its window start positions, and a uniformly distributed
    hash of its anchor. Every window fully contained in a text belongs to exactly one run.
    """
    boundaries = [np.empty(0, np.int64)]
    min_hashes = [np.empty(0, np.uint64)]
    for offset in range(0, len(content) - window_size + 1, STRIDE):
        hashes = _substring_hashes(
            content[offset : offset + STRIDE + window_size - 1], anchor_size
        )
        minima = _sliding_minima(hashes, window_size - anchor_size + 1)
        change_indices = np.flatnonzero(changes(minima))
        boundaries.append(offset + change_indices)
        min_hashes.append(minima[change_indices])
    boundaries = np.concatenate(boundaries)
    min_hashes = np.concatenate(min_hashes)
    boundaries = boundaries[changes(min_hashes)]
    min_hashes = min_hashes[changes(min_hashes)]

    text_offsets = run_offsets(lengths)
    text_starts = text_offsets[:-1][lengths >= window_size]
    insert_idx = np.searchsorted(boundaries, text_starts, "right")
    starts = np.insert(boundaries, insert_idx, text_starts)
    min_hashes = np.insert(min_hashes, insert_idx, min_hashes[insert_idx - 1])
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(content))[1:],
        text_offsets[text_indices + 1] - window_size + 1,
    )
    non_empty = starts < ends
    return (
        text_indices[non_empty],
        starts[non_empty],
        ends[non_empty],
        mix64(min_hashes[non_empty]),
    )


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    count = len(content) - length + 1
    words64 = np.ndarray(
        len(content), "<u8", np.append(content, np.zeros(7, np.uint8)), strides=1
    ).copy()
    if length < 8:
        words64 &= np.uint64(256**length - 1)
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes ^= hashes >> np.uint64(29)
        hashes += words64[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
