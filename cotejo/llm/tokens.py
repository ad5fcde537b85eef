"""Text tokenization using a Hugging Face `tokenizers` definition file.

Most words in a corpus are repeats, and typical tokenizers never merge a word with the whitespace, comma or period
that follows it. Texts are therefore split into *fragments* at those boundaries, and each distinct fragment is encoded
once and cached. If a probe shows that splitting changes a tokenizer's output, whole texts are encoded instead.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cotejo.llm.arrays import run_offsets, from_binary, run_sums, mix64, to_binary
from cotejo.sources.files import read_text

TOKENIZER_DIR = "TOKENIZER_DIR"

# The per-worker fragment cache uses at most 80 MB, or 120 MB if token ids need more than 16 bits.
MAX_REMEMBERED = 1_250_000
MAX_CACHED_BYTES = 31
MAX_CACHED_IDS = 15
# Small enough for the tokenizer's large `Encoding` objects to fit in the CPU cache.
FRAGMENTS_PER_BATCH = 256

# The tokenizer's per-input overhead costs as much as encoding a word, so uncached fragments are joined with a
# separator. The pattern matches fragments that `_split_fragments` would split from the separator on both sides.
SEPARATOR = " |"
JOINABLE_PATTERN = r"(?s)^[ \n].*[!-~]$"

PROBE_TEXT = "It's a trial,  isn't it?\n\n Yes... e.g., 3.5 of\tthe naïve ΟΔΟΣ café  au lait. \nA,b.c 日本語 'd \r\n"


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer definition. A bare file name is resolved against the local `$TOKENIZER_DIR`."""
    path = (
        file
        if "/" in file
        else f"file:{os.path.abspath(os.environ[TOKENIZER_DIR])}/{file}"
    )
    return spark.sparkContext.broadcast(read_text(spark, path))


def get_max_token_id(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values())


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> "Encoder":
    """Return this worker's encoder, which is reused across tasks along with its fragment cache."""
    # Spark already runs one task per core. By default, `tokenizers` would start one thread per core in every task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _FragmentCache(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._separator_ids = []
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            [
                PROBE_TEXT,
                *(f"a{token.content} b {token.content}." for token in added_tokens),
            ]
        )
        self.cuts_texts = np.array_equal(
            self._encode(_split_fragments(probes)[0])[0], self._encode(probes)[0]
        )
        if self.cuts_texts:
            self._separator_ids = self._tokenizer.encode(
                SEPARATOR, add_special_tokens=False
            ).ids

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `texts`, appending `eos_id` to each. Return the flattened ids and the token count per text."""
        if self.cuts_texts:
            fragments, fragment_counts = _split_fragments(texts)
            ids, lengths = self._encode(fragments)
            lengths = run_sums(lengths, fragment_counts)
        else:
            ids, lengths = self._encode(texts)
        return np.insert(ids, run_offsets(lengths)[1:], eos_id), lengths + 1

    def _encode(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = fragments.cast(pa.large_binary()).dictionary_encode()
        is_cached, cached_ids = self._memory.recall(encoded.dictionary)
        misses = np.flatnonzero(~is_cached)
        joinable = pc.match_substring_regex(
            encoded.dictionary.take(misses), JOINABLE_PATTERN
        ).to_numpy(zero_copy_only=False)
        codes = [np.flatnonzero(is_cached), misses[joinable], misses[~joinable]]
        parts = [cached_ids]
        for miss_codes, tokenize in zip(codes[1:], (self._together, self._one_by_one)):
            if len(miss_codes):
                parts.append(self._learn(encoded.dictionary.take(miss_codes), tokenize))
        by_code = (
            pa.concat_arrays(parts)
            .cast(pa.large_binary())
            .take(np.argsort(np.concatenate(codes), kind="stable"))
        )
        return from_binary(by_code.take(encoded.indices), np.uint32)

    def _learn(
        self,
        fragments: pa.Array,
        tokenize: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        strings = (
            fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
        batches = (
            strings[i : i + FRAGMENTS_PER_BATCH]
            for i in range(0, len(strings), FRAGMENTS_PER_BATCH)
        )
        ids, lengths = map(np.concatenate, zip(*map(tokenize, batches)))
        self._memory.remember(fragments, ids, lengths)
        return to_binary(ids, lengths)

    def _together(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the fragments as one joined string, then split the result on the separator's token id.

        Falls back to tokenizing them individually if the separator is not a single token or a fragment contains it.
        """
        if len(self._separator_ids) == 1:
            ids, _ = self._one_by_one([SEPARATOR.join(fragments) + SEPARATOR])
            separator_positions = np.flatnonzero(ids == self._separator_ids[0])
            if len(separator_positions) == len(fragments):
                return (
                    np.delete(ids, separator_positions),
                    np.diff(separator_positions, prepend=-1) - 1,
                )
        return self._one_by_one(fragments)

    def _one_by_one(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                fragments, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )


class _FragmentCache:
    """Fixed-size, direct-mapped cache of token ids for short fragments.

    Each fragment hashes to one slot and evicts the previous entry, so the cache adapts as the corpus vocabulary
    changes. Slots store the full fragment as their key, so hash collisions cannot cause false hits.
    """

    def __init__(self, id_dtype: np.dtype):
        self._spellings = np.zeros(
            (MAX_REMEMBERED, (1 + MAX_CACHED_BYTES) // 8), np.uint64
        )
        self._ids = np.zeros((MAX_REMEMBERED, 1 + MAX_CACHED_IDS), id_dtype)

    def recall(self, fragments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask and, for each hit, its 32-bit token ids packed into a binary value."""
        keys, slots = self._locate(fragments)
        is_cached = (self._spellings.take(slots, axis=0) == keys).all(axis=1)
        entries = self._ids.take(slots[is_cached], axis=0)
        ids = entries[:, 1:][
            np.arange(MAX_CACHED_IDS, dtype=entries.dtype) < entries[:, :1]
        ]
        return is_cached, to_binary(ids.astype(np.uint32), entries[:, 0])

    def remember(
        self, fragments: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        keys, slots = self._locate(fragments)
        cacheable = np.flatnonzero(
            (from_binary(fragments)[1] <= MAX_CACHED_BYTES)
            & (lengths <= MAX_CACHED_IDS)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        self._spellings[slots] = keys[cacheable[first_indices]]
        self._ids[slots] = _to_length_prefixed_rows(ids, lengths, MAX_CACHED_IDS)[
            cacheable[first_indices]
        ]

    def _locate(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys = _to_length_prefixed_rows(*from_binary(fragments), MAX_CACHED_BYTES).view(
            np.uint64
        )
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = mix64(hashes ^ key_part)
        return keys, (hashes % len(self._spellings)).astype(np.intp)


def _to_length_prefixed_rows(
    values: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Convert each run to a row holding its length followed by its values, zero-padded to `width`.

    Longer runs are truncated and marked with length `width` + 1.
    """
    rows = sliding_window_view(np.pad(values, (1, width)), 1 + width)[
        run_offsets(lengths)[:-1]
    ]
    rows[:, 0] = np.minimum(lengths, 1 + width)
    return rows * (np.arange(1 + width, dtype=rows.dtype) <= rows[:, :1])


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into fragments. Return the flattened fragments and the fragment count per text."""
    data, lengths = from_binary(texts)
    # Flag the last byte of each visible ASCII character or character in U+00C0 to U+07FF, which has no whitespace.
    is_visible_end = (data > 0x20) & (data < 0x7F)
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    next_bytes = data[1:]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[run_offsets(lengths)] = True
    offsets = np.flatnonzero(is_boundary)
    return to_binary(data, np.diff(offsets)), np.diff(
        np.searchsorted(offsets, run_offsets(lengths))
    )
