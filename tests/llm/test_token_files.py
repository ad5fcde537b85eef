import os
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock, patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cotejo.llm.arrays import run_offsets
from cotejo.llm.pfor import decode_blocks, encode_blocks
from cotejo.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER, tokenized_corpus
from cotejo.llm.token_files import TokenFile, read_token_files, write_token_files
from cotejo.llm.tokens import Encoder, encoder_of
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    collect_rows,
    read_documents,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'sZ9éΣİ×\u0301\u00a0\u0085\u2003\x1c\x00日😀",
    "  ",
    "'ll",
    "word",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module", params=[STORAGE_TOKENIZER, PACKING_TOKENIZER])
def named_encoder(request):
    return request.param, Encoder(Path(tokenizer_path(request.param)).read_text())


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_fragment_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    ids, lengths = encoder.encode(pa.array(texts), 2)
    assert encoder.cuts_texts
    assert [part.tolist() for part in np.split(ids, run_offsets(lengths)[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_cache_accepts_new_words_without_collisions():
    with patch("cotejo.llm.tokens.MAX_REMEMBERED", 500):
        encoder = Encoder(Path(tokenizer_path(PACKING_TOKENIZER)).read_text())
        tokenizer_spy = encoder._tokenizer = Mock(wraps=encoder._tokenizer)
        similar_words = [
            char * size + suffix
            for char in "a7"
            for size in range(1, 40)
            for suffix in ("", "\x00", "b")
        ]
        long_text = " ".join(
            [*similar_words, *(f"w{number}" for number in range(3000))]
        )
        for text in (long_text, long_text, " later words", " later words"):
            tokenizer_spy.reset_mock()
            assert encoder.encode(pa.array([text]), 2)[
                0
            ].tolist() == reference_token_ids(PACKING_TOKENIZER, text)
    tokenizer_spy.encode_batch_fast.assert_not_called()


@pytest.mark.parametrize(
    "text", [" quite\nnovel  wordings's 12 é!", " with | the |x separator ||"]
)
def test_uncached_fragments_are_encoded_as_one_text(named_encoder, text):
    name, encoder = named_encoder
    with patch.object(
        encoder, "_tokenizer", Mock(wraps=encoder._tokenizer)
    ) as tokenizer_spy:
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == reference_token_ids(
            name, text
        )
    assert len(tokenizer_spy.encode_batch_fast.call_args_list[0].args[0]) == 1


def test_worker_disables_tokenizer_parallelism_by_default():
    tokenizer_json = Path(tokenizer_path(PACKING_TOKENIZER)).read_text()
    with patch.dict(os.environ):
        os.environ.pop("TOKENIZERS_PARALLELISM", None)
        encoder_of.__wrapped__(tokenizer_json)
        assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_text_is_not_split_for_prefix_space_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = tokenizer.encode("one, two.\nthree").ids
    tokenizer.enable_truncation(2)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_texts and encoder.encode(pa.array(["one, two.\nthree"]), 2)[
        0
    ].tolist() == [*expected, 2]


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_blocks_round_trip_for_all_bit_widths(percentile):
    rng = np.random.default_rng(percentile)
    ids = np.concatenate(
        [rng.integers(0, 2**width, 256) for width in range(33)]
        + [[7] * 200, [2**32 - 1]]
    )
    ids[:4000:97] = rng.integers(0, 2**32, 42)
    content, sizes = encode_blocks(ids, percentile)
    assert np.array_equal(
        decode_blocks(content, run_offsets(sizes)[:-1])[: len(ids)], ids
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    ids = np.array([1000, 1001, 1002, 1003] * 32)
    ids[5] = 1000 + (0x1234 << 2 | 1)
    header = [*(1000).to_bytes(4, "little"), 2, 1, 2]
    assert encode_blocks(ids)[0].tolist() == [
        *header,
        *[0b11_10_01_00] * 32,
        5,
        0x34,
        0x12,
    ]


def test_token_files_round_trip_in_doc_id_order(any_size, tmp_path):
    documents = [
        (seed * 37 % 101, generate_text(seed, seed * 3)) for seed in range(60)
    ] + make_edge_case_documents()
    output_dir = f"{tmp_path}/a corpus"
    write_token_files(
        make_documents_df(any_size, documents),
        output_dir,
        STORAGE_TOKENIZER,
        70_000,
        ids_per_file=3000,
    )
    Path(output_dir, "ids-000000-0000-lost-attempt.pfor").write_bytes(
        b"left by a task that failed"
    )
    ids, starts, lengths, contents = zip(
        *sorted(
            collect_rows(read_token_files(any_size, output_dir)), key=lambda row: row[1]
        )
    )
    assert list(ids) == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    assert Counter(
        zip(ids, (tuple(np.frombuffer(content, "<u4")) for content in contents))
    ) == Counter(
        (doc_id, tuple(reference_token_ids(STORAGE_TOKENIZER, text, 70_000)))
        for doc_id, text in documents
    )


def test_supports_range_reads_and_rejects_truncated_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, [(1, generate_text(1, 900))]),
        str(tmp_path),
        tokenizer_path(STORAGE_TOKENIZER),
        2,
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.pfor"))
    expected = reference_token_ids(STORAGE_TOKENIZER, generate_text(1, 900))
    for start, end in [
        (0, 1),
        (127, 129),
        (256, 384),
        (300, 300),
        (1000, len(expected)),
    ]:
        assert (
            TokenFile(pa.BufferReader(content)).ids(start, end).tolist()
            == expected[start:end]
        )
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(content[:-1]))


def test_empty_corpus_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), STORAGE_TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "more")]), str(tmp_path), STORAGE_TOKENIZER, 2
        )


def test_tokenized_corpus_matches_reference_encoding(spark, data_root):
    expected, start = [], 0
    for doc_id, text in sorted(read_documents(f"{data_root}/sf0.001")):
        ids = np.array(reference_token_ids(STORAGE_TOKENIZER, text), "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_rows(tokenized_corpus(spark, f"{data_root}/sf0.001")))
        == expected
    )
