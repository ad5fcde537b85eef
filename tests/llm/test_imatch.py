import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, upper
from xxhash import xxh3_64_intdigest

from cotejo.llm.arrays import mix64
from cotejo.llm.imatch import (
    PUNCTUATION,
    IMatch,
    build_idf_lexicon,
    signature_similarity,
)
from cotejo.llm.queries import document_fingerprints
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    read_documents,
    split_words,
)

DOCUMENTS = [
    (seed, generate_text(seed, 150)) for seed in range(60)
] + make_edge_case_documents()
# Select terms with a document frequency of 2 to 15, out of 75 documents.
IDF_RANGE = math.log(5), math.log(75 / 2)


def hash_terms(text):
    terms = {word.lower().strip(PUNCTUATION) for word in split_words(text)} - {""}
    return {xxh3_64_intdigest(term.encode()) for term in terms}


def reference_lexicon():
    doc_frequencies = Counter(
        term for _, text in DOCUMENTS for term in hash_terms(text)
    )
    return {
        term: math.log(len(DOCUMENTS) / count)
        for term, count in doc_frequencies.items()
        if 2 <= count <= 15
    }


@pytest.fixture(scope="module")
def lexicon(cramped):
    return build_idf_lexicon(make_documents_df(cramped, DOCUMENTS), *IDF_RANGE)


def compute_fingerprints(lexicon, texts, matcher=IMatch()):
    fingerprints_df = matcher.with_fingerprints(
        make_documents_df(lexicon.sparkSession, list(enumerate(texts))),
        lexicon,
        {"key": "text"},
    )
    return [
        signatures
        for _, signatures in sorted(collect_rows(fingerprints_df, "doc_id", "key"))
    ]


def test_lexicon_filters_terms_by_corpus_wide_idf(lexicon):
    assert {
        term % 2**64: idf for term, idf in collect_rows(lexicon)
    } == pytest.approx(reference_lexicon())


def test_signatures_match_iff_term_subsets_match(lexicon):
    texts = [text for _, text in DOCUMENTS] + [
        generate_text(1, length) for length in range(130, 150)
    ]
    lexicon_terms = reference_lexicon().keys()
    fingerprints = compute_fingerprints(lexicon, texts)
    doc_terms = [
        np.array(list(hash_terms(text) & lexicon_terms or hash_terms(text)), np.uint64)
        for text in texts
    ]
    for subset_index in range(IMatch.signatures):
        term_subsets = [
            frozenset(
                terms[mix64(terms, subset_index) / 2**64 <= IMatch.shrink**subset_index]
            )
            for terms in doc_terms
        ]
        signatures = [fingerprint[subset_index] for fingerprint in fingerprints]
        assert (
            len(set(term_subsets))
            == len(set(signatures))
            == len(set(zip(term_subsets, signatures)))
        )
        assert [not terms for terms in term_subsets] == [
            signature == 0 for signature in signatures
        ]


def test_fingerprints_ignore_order_case_punctuation_and_terms_outside_idf_range(
    lexicon,
):
    text = generate_text(3, 150)
    perturbed_text = ", ".join(reversed(text.upper().split())) + " re re unheardof"
    original, perturbed, unrelated = compute_fingerprints(
        lexicon, [text, perturbed_text, generate_text(4, 150)]
    )
    assert original == perturbed and original[0] != unrelated[0]


def test_joined_lexicon_matches_broadcast_lexicon(lexicon):
    df = make_documents_df(lexicon.sparkSession, DOCUMENTS).withColumn(
        "other", upper(F.left("text", lit(300)))
    )
    columns = {"fingerprint": "text", "new": "other"}
    broadcast_df = IMatch().with_fingerprints(df, lexicon, columns)
    joined_df = IMatch(max_broadcast_terms=0).with_fingerprints(df, lexicon, columns)
    assert joined_df.columns == broadcast_df.columns == [*df.columns, "new"]
    assert sorted(map(repr, collect_rows(joined_df))) == sorted(
        map(repr, collect_rows(broadcast_df))
    )


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    pairs = [([1, 2, 3, 0, 0], [1, 2, 9, 4, 0]), ([0, 0], [0, 0]), ([0, 0], [5, 0])]
    row = (
        spark.range(1)
        .select([signature_similarity(lit(left), lit(right)) for left, right in pairs])
        .first()
    )
    assert tuple(row) == (0.5, 1.0, 0.0)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        IMatch()
        .with_fingerprints(
            empty_df, build_idf_lexicon(empty_df), {"fingerprint": "text"}
        )
        .collect()
        == []
    )


def test_document_fingerprints_query_matches_duplicates_with_few_collisions(
    spark, corpus_dir
):
    texts = dict(read_documents(corpus_dir))
    pairs = {
        (texts[doc_id], tuple(fingerprint))
        for doc_id, fingerprint in collect_rows(
            document_fingerprints(spark, corpus_dir)
        )
    }
    assert len(pairs) == len(set(texts.values()))
    assert len({fingerprint for _, fingerprint in pairs}) > 0.95 * len(pairs)
