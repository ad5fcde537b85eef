"""Word embeddings by random indexing (Kanerva, Kristoferson and Holst, 2000), and pooled document embeddings.

Each word has a fixed, sparse *index vector* with a few random +1/-1 entries. Its embedding is the sum of its
neighbours' index vectors over all occurrences, so words in similar contexts get similar embeddings. Training takes
a single pass over the corpus and uses only sum aggregations.

Words are hashed into a fixed-size embedding table, which bounds the model size for any corpus. Hash collisions
obscure rare words, so a second table embeds word *shapes* the same way, such as "uppercase ending in two
exclamation marks". A word's vector combines its entries from both tables.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotejo.llm.arrays import (
    run_offsets,
    from_binary,
    positions_in_run,
    run_sums,
    mix64,
)
from cotejo.llm.tables import sanitized_text
from cotejo.llm.tasks import Chunks, map_partitions
from cotejo.llm.words import EncodedWords

SIGNS_PER_INDEX_VECTOR = 2
SHAPE_ROWS = 1 << 12

_CLASS_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)


@dataclass(frozen=True)
class WordVectors:
    """Embedding `table` with one row per dimension and one unit-norm or zero column per shape or word bucket."""

    table: np.ndarray

    @classmethod
    def learn(
        cls, documents: DataFrame, n_word_buckets: int = 1 << 15, dimensions: int = 32
    ) -> Self:
        """Train by summing each word's context vectors over `text`. The driver collects only the fixed-size table."""
        shape = (dimensions, SHAPE_ROWS + n_word_buckets)
        names = [f"d{dimension}" for dimension in range(dimensions)]
        schema = ", ".join(f"{name} long" for name in ["row", *names])
        partials_df = map_partitions(
            documents.select(sanitized_text()),
            partial(_sum_context_vectors, shape, names),
            schema,
        )
        sums = (
            partials_df.groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in names))
            .toArrow()
        )
        table = np.zeros(shape)
        table[:, sums["row"].to_numpy()] = [sums[name].to_numpy() for name in names]
        # Apply a signed square root so the most frequent neighbours do not dominate every vector.
        table = np.sign(table) * np.sqrt(np.abs(table))
        return cls(
            (table / np.maximum(np.linalg.norm(table, axis=0), 1)).astype(np.float32)
        )

    @property
    def pooled_size(self) -> int:
        return 2 * (len(self.table) + 1) + 2

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean dot product of adjacent vectors, log length and lexical diversity.

        The last two features are included because mean pooling discards the total and distinct word counts.
        """
        words = EncodedWords.of(texts)
        has_previous = positions_in_run(words.lengths) > 0
        sums = []
        for indices in _embedding_indices(words, self.table.shape[1]):
            indices = indices[words.codes]
            dot_products = np.zeros(len(words.codes), np.float32)
            for dimension_weights in self.table:
                values = dimension_weights.take(indices)
                dot_products[1:] += values[1:] * values[:-1]
                sums.append(run_sums(values, words.lengths))
            sums.append(run_sums(dot_products * has_previous, words.lengths))
        log_length = np.log(2.0 + words.lengths)
        diversity = np.log(2.0 + words.distinct().lengths) / log_length
        return np.column_stack(
            [*(sums / np.maximum(words.lengths, 1)), log_length, diversity]
        ).astype(np.float32)


def _embedding_indices(
    words: EncodedWords, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shape bucket and word bucket of each vocabulary entry.

    A shape combines the word's log-scale byte length with the character classes of its first and last two bytes.
    """
    data, lengths = from_binary(words.vocabulary)
    byte_classes = _CLASS_OF_BYTE[np.append(data, np.uint8(0))]
    offsets = run_offsets(lengths)
    first = offsets[:-1]
    last = np.maximum(offsets[1:] - 1, offsets[:-1])
    shapes = np.frexp(lengths)[1].astype(np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | byte_classes[position]
    word_buckets = SHAPE_ROWS + words.vocabulary_hashes() % (n_buckets - SHAPE_ROWS)
    return (mix64(shapes) % SHAPE_ROWS).astype(np.intp), word_buckets.astype(np.intp)


def _sum_context_vectors(
    shape: tuple[int, int], names: list[str], chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Sum context vectors per bucket. Left and right neighbours use different index vectors to capture word order."""
    dimensions, n_buckets = shape
    hashes = [
        mix64(np.arange(n_buckets), seed) for seed in range(2 * SIGNS_PER_INDEX_VECTOR)
    ]
    dimension_offsets = [
        ((hashed >> 1) % dimensions * n_buckets).astype(np.intp) for hashed in hashes
    ]
    signs = [(hashed & 1).astype(np.int64) * 2 - 1 for hashed in hashes]
    sums = np.zeros(shape, np.int64)
    for chunk in chunks:
        words = EncodedWords.of(chunk["text"])
        right_positions = np.flatnonzero(positions_in_run(words.lengths) > 0)
        for indices in _embedding_indices(words, n_buckets):
            bigrams = (
                indices[words.codes[right_positions - 1]],
                indices[words.codes[right_positions]],
            )
            for i, (offset, sign) in enumerate(zip(dimension_offsets, signs)):
                word, neighbour = bigrams if i % 2 else reversed(bigrams)
                np.add.at(sums.ravel(), offset[neighbour] + word, sign[neighbour])
    nonzero_buckets = np.flatnonzero(sums.any(axis=0))
    yield pa.record_batch([nonzero_buckets, *sums[:, nonzero_buckets]], ["row", *names])
