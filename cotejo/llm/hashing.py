"""Vectorized XXH64 (Collet, 2012) over many short spans of one buffer, avoiding a Python call per span."""

import numpy as np
from xxhash import xxh64_intdigest

from cotejo.llm.arrays import runs

PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_4 = 0x85EBCA77C2B2AE63
PRIME_5 = 0x27D4EB2F165667C5
# XXH64 processes inputs of at least this many bytes in stripes. These are delegated to the xxhash library.
STRIPE = 32


def span_hashes(
    content: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned hash of each span [start, end) of `content`. Spans are batched by size."""
    sizes = np.minimum(ends - starts, STRIPE).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    hashes = np.empty(len(starts), "<u8")
    for offset, count in zip(*runs(sizes[order])):
        batch = order[offset : offset + count]
        if (size := int(sizes[batch[0]])) < STRIPE:
            hashes[batch] = _short_hashes(content, starts[batch], size, seed)
        else:
            spans = zip(starts[batch].tolist(), ends[batch].tolist())
            hashes[batch] = np.array(
                [xxh64_intdigest(content[start:end], seed) for start, end in spans],
                np.uint64,
            )
    return hashes


def _short_hashes(
    content: bytes, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    def read_uint(offset: int, width: int) -> np.ndarray:
        values = np.ndarray(
            len(content) - offset - width + 1, f"<u{width}", content, offset, strides=1
        )
        return values[starts].astype(np.uint64, copy=False)

    hashes = np.full(len(starts), (seed + PRIME_5 + size) % 2**64, np.uint64)
    for offset in range(0, size - 7, 8):
        hashes = (
            _rotate_left(
                hashes ^ _rotate_left(read_uint(offset, 8) * PRIME_2, 31) * PRIME_1, 27
            )
            * PRIME_1
            + PRIME_4
        )
    if size & 4:
        hashes = (
            _rotate_left(hashes ^ read_uint(size & ~7, 4) * PRIME_1, 23) * PRIME_2
            + PRIME_3
        )
    for offset in range(size & ~3, size):
        hashes = _rotate_left(hashes ^ read_uint(offset, 1) * PRIME_5, 11) * PRIME_1
    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
