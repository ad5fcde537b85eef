"""Pack documents into training sequences so that similar documents share a sequence.

Each document's bag of token ids is reduced to a few dimensions by a hash-based random projection, and the
normalised vector is mapped to a locality-preserving Hilbert curve key. Documents are range-sorted by that key and
concatenated, and the token stream is split into fixed-length sequences. Only the last sequence needs padding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cotejo.llm.arrays import (
    from_binary,
    run_indices,
    positions_in_run,
    run_sums,
    mix64,
    to_binary,
)
from cotejo.llm.hilbert import hilbert_keys
from cotejo.llm.tables import doc_id, sanitized_text
from cotejo.llm.tasks import map_chunks, stored
from cotejo.llm.tokens import encoder_of, get_max_token_id, broadcast_tokenizer
from cotejo.operators.ordered import OrderedGroups

KEY_BITS = 60
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_in_hilbert_order(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize each row (`doc_id`, `text`), append `end_id`, and split the ids into pieces at sequence boundaries.

    A piece holds `length` of its document's `doc_tokens` ids, beginning at `start`, and is placed at `offset` in
    sequence `sequence_id`. Its `ids` are little-endian unsigned 32-bit integers. Every id is in exactly one piece.

    A null or empty text encodes to just `end_id`, and a long text spans several sequences. Rows with the same
    Hilbert key are ordered by `doc_id`, nulls first, and then by the hash of their token ids. Duplicate rows are
    all packed, consecutively. Other columns are ignored, and empty input produces no pieces.
    """
    if sequence_length < 1 or not 2 <= dimensions <= KEY_BITS:
        raise ValueError(
            f"sequence_length must be at least 1, and dimensions between 2 and {KEY_BITS}"
        )
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer)
    id_dtype = np.min_scalar_type(max(get_max_token_id(definition.value), end_id))
    encode_chunk = partial(_encode_and_locate, definition, end_id, dimensions, id_dtype)
    schema = "doc_id long, doc_tokens long, curve_key long, ids binary"
    keyed_df = map_chunks(
        documents.select(doc_id(), sanitized_text()), encode_chunk, schema
    )
    encoded_df = stored(
        keyed_df.withColumns(
            {"ids_hash": xxhash64("ids"), "row_id": monotonically_increasing_id()}
        )
    )

    ordered = OrderedGroups(
        encoded_df.drop("ids"), [], ["curve_key", "doc_id", "ids_hash", "row_id"]
    )
    end_offsets_df = (
        ordered.running_sum("end", col("doc_tokens")).rows().select("row_id", "end")
    )
    joined_df = encoded_df.join(end_offsets_df, "row_id").select("doc_id", "end", "ids")
    return map_chunks(
        joined_df,
        partial(_split_at_sequence_boundaries, sequence_length, id_dtype),
        PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into rows (`sequence_id`, `n_tokens`, `ids`).

    A short sequence is padded to `sequence_length` unless its token count is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = rpad("ids", 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )


def _encode_and_locate(
    definition: Broadcast,
    end_id: int,
    dimensions: int,
    narrow: np.dtype,
    chunk: pa.RecordBatch,
) -> pa.RecordBatch:
    texts = chunk["text"].dictionary_encode()
    ids, lengths = encoder_of(definition.value).encode(texts.dictionary, end_id)
    keys = _curve_keys(ids.astype(np.intp), lengths, dimensions)
    packed_ids = to_binary(ids.astype(narrow), lengths)
    distinct_batch = pa.record_batch(
        {"doc_tokens": lengths, "curve_key": keys, "ids": packed_ids}
    )
    return distinct_batch.take(texts.indices).add_column(0, "doc_id", chunk["doc_id"])


def _curve_keys(ids: np.ndarray, lengths: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the Hilbert key of each document.

    The projection weights are integer-valued, so the sums are exact and identical texts get identical keys.
    """
    vocabulary = np.arange(ids.max() + 1)
    bits = KEY_BITS // dimensions
    weights = (
        (mix64(vocabulary, axis) >> 56) * 2.0 - 255 for axis in range(dimensions)
    )
    projections = np.column_stack(
        [run_sums(weight.take(ids), lengths) for weight in weights]
    )
    unit_vectors = projections / np.maximum(
        np.linalg.norm(projections, axis=1, keepdims=True), 1
    )
    return hilbert_keys(
        np.minimum((unit_vectors + 1) * 2 ** (bits - 1), 2**bits - 1), bits
    )


def _split_at_sequence_boundaries(
    sequence_length: int, narrow: np.dtype, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    ids, doc_lengths = from_binary(chunk["ids"], narrow)
    doc_ends = chunk["end"].to_numpy()
    doc_starts = doc_ends - doc_lengths
    piece_counts = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    row_idx = run_indices(piece_counts)
    sequence_ids = doc_starts[row_idx] // sequence_length + positions_in_run(
        piece_counts
    )
    piece_starts = np.maximum(doc_starts[row_idx], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[row_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(row_idx),
            "start": piece_starts - doc_starts[row_idx],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[row_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": to_binary(ids.astype("<u4"), piece_lengths),
        }
    )
