from collections import Counter
from math import log10

import pytest

from cotejo.llm.backoff import compute_backoff_scores
from cotejo.llm.queries import language_model_scores
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    read_documents,
    split_words,
)


def count_ngrams(text, order):
    words = tuple(word.lower() for word in split_words(text))
    counts = Counter(
        words[start : start + n]
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    )
    counts[()] = len(words)
    return words, counts


def brute_force_scores(documents, corpus=None, order=3):
    corpus_counts = Counter()
    for _, text in documents if corpus is None else corpus:
        corpus_counts.update(count_ngrams(text, order)[1])
    for doc_id, text in documents:
        words, doc_counts = count_ngrams(text, order)

        def count(ngram):
            return corpus_counts[ngram] - (doc_counts[ngram] if corpus is None else 0)

        def score(ngram):
            if count(ngram):
                return count(ngram) / count(ngram[:-1])
            return 0.4 * score(ngram[1:]) if len(ngram) > 1 else 1 / (count(()) + 1)

        ngrams = (words[max(0, end - order) : end] for end in range(1, len(words) + 1))
        yield doc_id, len(words), sum(log10(score(ngram)) for ngram in ngrams)


def assert_close(scores_df, expected):
    def sort_key(row):
        return str(row[0]), row[1:]

    actual, expected = sorted(
        collect_rows(scores_df, "doc_id", "n_words", "log10_score"), key=sort_key
    ), sorted(expected, key=sort_key)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_scores_match_hand_computed_values(spark):
    corpus_df = make_documents_df(spark, [(1, "a b c"), (2, "a b d b")])
    (row,) = compute_backoff_scores(
        make_documents_df(spark, [(7, "A b c b z")]), corpus_df
    ).collect()
    expected = 2 / 7 * (2 / 2) * (1 / 2) * (0.4**2 * 3 / 7) * (0.4**2 / 8)
    assert row[:4] == (7, 5, 2, 1)
    assert row[4:] == pytest.approx((log10(expected), expected ** (-1 / 5)))


def test_leave_one_out_scores_match_brute_force(any_size):
    documents = [
        (seed, generate_text(seed % 40, seed * 3, vocabulary=60)) for seed in range(50)
    ] + make_edge_case_documents()
    assert_close(
        compute_backoff_scores(make_documents_df(any_size, documents)),
        brute_force_scores(documents),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_against_separate_corpus_match_brute_force(cramped, order):
    corpus = [(seed, generate_text(seed, 200, vocabulary=12)) for seed in range(15)]
    documents = [(seed, generate_text(seed, seed, vocabulary=15)) for seed in range(25)]
    scores_df = compute_backoff_scores(
        make_documents_df(cramped, documents), make_documents_df(cramped, corpus), order
    )
    assert_close(scores_df, brute_force_scores(documents, corpus, order))


def test_handles_empty_input_and_null_text(spark):
    assert compute_backoff_scores(make_documents_df(spark, [])).count() == 0
    assert collect_rows(
        compute_backoff_scores(make_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0, 0, 0.0, None)]


def test_language_model_scores_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert_close(
        language_model_scores(spark, data_dir),
        brute_force_scores(read_documents(data_dir)),
    )
