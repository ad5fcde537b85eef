import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, lit, struct

from cotejo.llm.queries import repeated_passages
from cotejo.llm.repeats import _Search, find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    read_documents,
)


def brute_force_remove_repeats(documents, min_length=50):
    """Yield (doc_id, size in bytes, removed spans, remaining bytes) for each document."""
    rows = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in documents
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(rows, key=lambda row: row[1]):
        for start in range(len(text) - min_length + 1):
            min_rank_by_window.setdefault(text[start : start + min_length], rank)
    for doc_id, rank, text in rows:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if min_rank_by_window[text[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = b"x" * min_length
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ), remaining


def assert_equals_brute_force(spark, documents, min_length=50, **options):
    rows = collect_rows(
        find_duplicate_spans(make_documents_df(spark, documents), min_length, **options)
    )
    actual = (
        (*row[:2], tuple((span["start"], span["end"]) for span in row[2]), row[3])
        for row in rows
    )
    assert Counter(actual) == Counter(brute_force_remove_repeats(documents, min_length))


def test_handles_duplicates_shared_passages_and_edge_cases(any_size):
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    documents = [
        *(
            (
                100 - seed,
                f"{generate_text(seed, 15)} {passage} {generate_text(-seed, 15)}",
            )
            for seed in range(10, 50)
        ),
        *((200 + copy, original) for copy in range(30)),
        *(
            (300 + offset, original[:offset] + "#" + original[offset:])
            for offset in range(0, 900, 70)
        ),
        (2000, "z" * 5000),
        (2001, "z" * 60 + "ab" * 3000),
        (2002, "ba" * 26),
        (9008, generate_text(904, 25_000)[3000:90_000]),
    ]
    assert_equals_brute_force(any_size, documents + make_edge_case_documents())


@pytest.mark.parametrize("length", [1, 9, 300])
def test_custom_match_lengths_with_low_memory_limit(spark, length):
    documents = [
        (seed, generate_text(seed % 7, 80 + seed, vocabulary=30)) for seed in range(12)
    ]
    assert_equals_brute_force(spark, documents, length, memory_bytes=300_000)


def test_match_boundary_conditions(spark):
    passage = "".join(map(chr, range(65, 115)))
    documents = [
        (1, "<" + passage + ">"),
        (2, passage),
        (3, passage[:49]),
        (4, passage[49:] + ">"),
        (5, "9" * 200),
    ]
    remaining_by_id = dict(
        collect_rows(
            find_duplicate_spans(make_documents_df(spark, documents)), "doc_id", "kept"
        )
    )
    assert remaining_by_id == {
        doc_id: b"" if doc_id == 2 else text.encode() for doc_id, text in documents
    }


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = generate_text(1, 30)
    # The accented letters at each end share a UTF-8 byte across the two documents, so the match splits them.
    documents = [
        (1, f"é{passage}é"),
        (2, f"own ĩ{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, "short"),
    ]
    df = make_documents_df(spark, documents).withColumn(
        "nested", struct(array(lit(1)).alias("list"))
    )
    deduplicated_df = remove_duplicate_spans(df)
    assert deduplicated_df.dtypes == df.dtypes
    expected = [documents[0], (2, "own  end"), *documents[3:]]
    assert Counter(row[:-1] for row in collect_rows(deduplicated_df)) == Counter(
        (*document, *["theirs"] * len(CONFLICTING_COLUMNS)) for document in expected
    )


@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "")]], ids=["no rows", "no text"]
)
def test_handles_empty_input(spark, documents):
    assert_equals_brute_force(spark, documents)


def test_repeated_passages_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert sorted(collect_rows(repeated_passages(spark, data_dir))) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in sorted(
            brute_force_remove_repeats(read_documents(data_dir))
        )
    ]


@pytest.mark.parametrize(
    ("memory_bytes", "sorted_owners"), [(1 << 20, [1, 2]), (2000, [1, 2, 3, 3, 4])]
)
def test_prunes_unshared_chunks_before_sort_when_memory_allows(
    memory_bytes, sorted_owners
):
    passage = generate_text(1, 30).encode()[:50]
    unshared_text = generate_text(2, 30).encode()
    texts = [
        b"(" + passage,
        passage + b")",
        unshared_text,
        unshared_text + b"!",
        generate_text(3, 30).encode(),
    ]
    chunks = pa.table({"owner": [1, 2, 3, 3, 4], "text": texts})
    candidate_batches = _Search.for_windows(50, memory_bytes)._contested(
        iter(chunks.to_batches(2))
    )
    assert (
        pa.Table.from_batches(candidate_batches)["owner"].to_pylist() == sorted_owners
    )
