from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from cotejo.llm.hilbert import hilbert_keys
from cotejo.llm.packing import assemble_sequences, pack_in_hilbert_order
from cotejo.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    collect_rows,
    read_documents,
)


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def assert_contiguous(pieces, sequence_length):
    global_offset = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_once_regardless_of_partitioning(spark, cramped):
    documents = [
        (seed, generate_text(seed % 30, seed % 30 * 9)) for seed in range(50)
    ] + make_edge_case_documents()
    pieces = collect_sorted_pieces(
        pack_in_hilbert_order(
            make_documents_df(spark, documents),
            PACKING_TOKENIZER,
            2,
            sequence_length=100,
        )
    )
    assert_contiguous(pieces, 100)
    reassembled_docs = []
    for piece in pieces:
        reassembled_docs += [(piece.doc_id, piece.doc_tokens, [])] * (piece.start == 0)
        assert (
            reassembled_docs[-1][0] == piece.doc_id
            and len(reassembled_docs[-1][2]) == piece.start
        )
        reassembled_docs[-1][2].extend(np.frombuffer(piece.ids, "<u4"))
    assert all(
        n_tokens == len(token_ids) for _, n_tokens, token_ids in reassembled_docs
    )
    assert Counter(
        (doc_id, *token_ids) for doc_id, _, token_ids in reassembled_docs
    ) == Counter(
        (doc_id, *reference_token_ids(PACKING_TOKENIZER, text))
        for doc_id, text in documents
    )
    assert (
        collect_sorted_pieces(
            pack_in_hilbert_order(
                make_documents_df(cramped, documents[::-1]), PACKING_TOKENIZER, 2, 100
            )
        )
        == pieces
    )


def test_packs_same_topic_documents_together(spark):
    topics = [
        "goal team match ball",
        "salt oven flour pan",
        "star moon orbit sun",
        "loan bank rate tax",
    ]
    rng = np.random.default_rng(0)
    documents = [
        (doc_id, " ".join(rng.choice(topics[doc_id % 4].split(), 200)))
        for doc_id in range(200)
    ]
    pieces = collect_sorted_pieces(
        pack_in_hilbert_order(make_documents_df(spark, documents), PACKING_TOKENIZER, 2)
    )
    assert np.mean([a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(pieces)]) > 0.85


@pytest.mark.parametrize(("words", "last"), [(10, 8), (11, 4), (15, 8)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, last):
    pieces_df = pack_in_hilbert_order(
        make_documents_df(spark, [(1, "cat " * words)]),
        PACKING_TOKENIZER,
        70_000,
        sequence_length=8,
    )
    sequences = sorted(
        collect_rows(assemble_sequences(pieces_df, pad_id=300, sequence_length=8))
    )
    token_ids = np.frombuffer(
        b"".join(token_bytes for _, _, token_bytes in sequences), "<u4"
    ).tolist()
    assert (
        token_ids
        == (reference_token_ids(PACKING_TOKENIZER, "cat " * words, 70_000) + [300] * 8)[
            : 8 + last
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_in_hilbert_order(
            make_documents_df(spark, []), PACKING_TOKENIZER, 2
        ).collect()
        == []
    )


def test_packed_pieces_query_checksums_match_reference_token_ids(spark, data_root):
    documents = read_documents(f"{data_root}/sf0.001")
    token_ids_by_doc = {
        doc_id: np.array(reference_token_ids(PACKING_TOKENIZER, text), "<u4")
        for doc_id, text in documents
    }
    pieces = collect_sorted_pieces(packed_pieces(spark, f"{data_root}/sf0.001"))
    assert_contiguous(pieces, 4096)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert all(
        piece.ids_crc32
        == crc32(token_ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
