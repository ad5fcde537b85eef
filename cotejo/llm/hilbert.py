"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of coordinates below 2 ** `bits`.

    Cells with consecutive indices are adjacent.
    """
    axes = cells.T.astype(np.int64)
    if len(axes) * bits > 63:
        raise ValueError("A key has room for 63 bits over all dimensions")
    # From the most significant bit down, rotate and reflect the lower bits into their sub-cube's coordinate frame.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set
    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
