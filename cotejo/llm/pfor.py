"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski, Héman, Nes and Boncz, 2006).

A block stores 128 ids as offsets from its minimum, bit-packed at the width needed for a given percentile of them.
Wider values are *exceptions*, whose remaining high bits are stored separately. All numbers are little-endian.

    header       minimum (4 bytes), width in bits (1), number of exceptions (1), bytes per exception (1)
    packed ids   16 x width bytes, the first id in the lowest bits
    exceptions   each a position in the block (1 byte) followed by the high bits
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cotejo.llm.arrays import run_offsets, run_indices, positions_in_run

BLOCK_IDS = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    ids: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `ids`, returning the bytes and the byte size of each block. The last block is padded with its last id."""
    blocks = (
        np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS))
        .astype(np.uint32)
        .reshape(-1, BLOCK_IDS)
    )
    headers = np.empty(len(blocks), HEADER_DTYPE)
    sorted_blocks = np.sort(blocks, axis=1)
    rank = max(math.ceil(percentile / 100 * BLOCK_IDS), 1) - 1
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = widths = _bit_lengths(
        sorted_blocks[:, rank] - sorted_blocks[:, 0]
    )
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - widths + 7
    ) // 8
    blocks -= sorted_blocks[:, :1]
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(blocks > masks), BLOCK_IDS)
    high_bits = blocks[block_idx, positions] >> widths[block_idx]
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    blocks &= masks

    exception_list_sizes = headers["exceptions"] * (
        1 + headers["high_bytes"].astype(np.int64)
    )
    block_sizes = HEADER_DTYPE.itemsize + _packed_bytes(widths) + exception_list_sizes
    block_offsets = run_offsets(block_sizes)[:-1]
    buffer = np.empty(block_sizes.sum(), np.uint8)
    buffer[block_offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(buffer, _packed_bytes(width), writeable=True)
        windows[block_offsets[has_width] + HEADER_DTYPE.itemsize] = _pack_bits(
            blocks[has_width], width
        )
    _, entry_offsets, high_bytes = _exception_entries(headers, block_offsets)
    buffer[entry_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        buffer[entry_offsets[high_bytes > byte] + 1 + byte] = (
            high_bits[high_bytes > byte] >> 8 * byte & 0xFF
        )
    return buffer, block_sizes


def decode_blocks(buffer: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the ids of the blocks that start at `block_offsets` in `buffer`."""
    headers = (
        buffer[block_offsets[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .view(HEADER_DTYPE)
        .ravel()
    )
    widths = headers["width"]
    blocks = np.zeros((len(block_offsets), BLOCK_IDS), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(buffer, _packed_bytes(width))
        blocks[has_width] = _unpack_bits(
            windows[block_offsets[has_width] + HEADER_DTYPE.itemsize], width
        )
    block_idx, entry_offsets, high_bytes = _exception_entries(headers, block_offsets)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(high_bytes.max(initial=0)):
        high_bits[high_bytes > byte] |= (
            buffer[entry_offsets[high_bytes > byte] + 1 + byte].astype(np.uint32)
            << 8 * byte
        )
    blocks[block_idx, buffer[entry_offsets]] |= high_bits << widths[block_idx]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _packed_bytes(width: int | np.ndarray) -> int | np.ndarray:
    return width * (BLOCK_IDS // 8)


def _exception_entries(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block index, entry byte offset and number of high bytes of each exception."""
    block_idx = run_indices(headers["exceptions"])
    list_offsets = (
        block_offsets
        + HEADER_DTYPE.itemsize
        + _packed_bytes(headers["width"].astype(np.int64))
    )
    high_bytes = headers["high_bytes"].astype(np.int64)[block_idx]
    return (
        block_idx,
        list_offsets[block_idx]
        + positions_in_run(headers["exceptions"]) * (1 + high_bytes),
        high_bytes,
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the blocks. Each group of 32 ids fills exactly `width` 32-bit words, so all groups are packed at once."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    lanes &= np.uint32(2**width - 1)
    return lanes.T.reshape(-1, BLOCK_IDS)
