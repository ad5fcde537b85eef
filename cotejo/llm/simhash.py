"""Near-duplicate detection with SimHash (Charikar, 2002), by Hamming distance between 64-bit fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from cotejo.llm.arrays import (
    run_offsets,
    from_binary,
    run_indices,
    positions_in_run,
    run_sums,
)
from cotejo.llm.hashing import span_hashes
from cotejo.llm.popcount_grid import find_spanning_edges
from cotejo.llm.tables import doc_id, row_struct, sanitized_text
from cotejo.llm.tasks import map_chunks, stored
from cotejo.operators.components import component_labels
from cotejo.operators.groups import first_per_key
from cotejo.operators.joins import lookup

SEED = 42
# Shingles processed per batch. The byte histogram takes 2 KB for each text in the batch.
SHINGLES_PER_BATCH = 1 << 14

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """For each row (`doc_id`, `text`), return its `fingerprint` and its connected component's smallest id, `component_id`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is 1 if it is set in more
    than half of the XXH64 hashes of the text's shingles, including duplicates; a tie gives 0. Fingerprints within
    Hamming distance `max_distance` are linked, with no false negatives. Identical fingerprints are searched once.

    A text shorter than a shingle counts as one shingle, a null or blank text has fingerprint 0, and long texts are
    not truncated. Duplicate rows and ids each get their own result. Rows with null ids are linked normally, but
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    gives an empty result.
    """
    fingerprints = _with_fingerprints(
        documents.select(doc_id(), sanitized_text()), shingle_words
    )
    labelled = _with_component_labels(fingerprints, max_distance)
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return lookup(labelled, component_ids, ["label"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `simhash_components`.

    The row with the smallest id is kept, nulls last. Ties are broken by the lowest text hash, and then
    arbitrarily. `documents` is read twice.
    """
    key_exprs = {
        "no_id": isnull(doc_id()),
        "id": coalesce(doc_id(), lit(0)),
        "text_hash": xxhash64("text"),
    }
    keys = list(key_exprs)
    columns = [column.alias(name) for name, column in key_exprs.items()]
    labelled = _with_component_labels(
        _with_fingerprints(documents.select(*columns, sanitized_text()), shingle_words),
        max_distance,
    )
    representative_keys = first_per_key(labelled, ["label"], keys).select(keys)
    deduplicated = first_per_key(documents.select(*columns, row_struct()), keys, keys)
    # An inner join on plain columns reuses the window's partitioning, so the texts are shuffled only once.
    return deduplicated.join(representative_keys, keys).select("row.*")


def _with_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace `text` with its `fingerprint` and materialize the result."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def fingerprint_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return chunk.drop_columns("text").append_column(
            "fingerprint", _compute_simhashes(chunk["text"], shingle_words)
        )

    return stored(
        map_chunks(
            df,
            fingerprint_chunk,
            StructType([*df.drop("text").schema]).add("fingerprint", "long"),
        )
    )


def _with_component_labels(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add each fingerprint's connected component `label` and materialize the result."""
    labels = component_labels(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return stored(
        lookup(fingerprints, labels, ["fingerprint"]).withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )


def _extract_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of space-joined words, the shingles' start and end offsets in it, and the shingle count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    word_bytes, word_lengths = from_binary(tokens.flatten())
    word_counts = run_sums(
        word_lengths > 0, tokens.value_lengths().to_numpy(), np.int64
    )
    word_lengths = word_lengths[word_lengths > 0]
    word_starts = run_offsets(word_lengths + 1)

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_idx = np.repeat(
        run_offsets(word_counts)[:-1], shingle_counts
    ) + positions_in_run(shingle_counts)
    end_idx = start_idx + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    return (
        np.insert(word_bytes, run_offsets(word_lengths)[1:], ord(" ")).tobytes(),
        word_starts[start_idx],
        word_starts[end_idx] - 1,
        shingle_counts,
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    text_bytes, starts, ends, shingle_counts = _extract_shingles(texts, shingle_words)
    text_idx = run_indices(shingle_counts)
    hashes = span_hashes(text_bytes, starts, ends, SEED)
    bit_counts = np.zeros((len(texts), 8, 8))
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        batch_text_idx, local_idx = np.unique(text_idx[batch], return_inverse=True)
        for byte_idx, byte_values in enumerate(
            hashes[batch].view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                local_idx * 256 + byte_values, minlength=len(batch_text_idx) * 256
            )
            bit_counts[batch_text_idx, byte_idx] += (
                histogram.reshape(-1, 256).astype(np.float32) @ _BITS_OF_BYTE
            )
    bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
