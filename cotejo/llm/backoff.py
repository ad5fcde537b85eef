"""Language model scoring with Stupid Backoff (Brants, Popat, Xu, Och and Dean, 2007).

The model is fully distributed. Texts are exploded into n-grams and joined to a hash-partitioned count
table for each order, then the word scores are summed per document. See `cotejo.llm.blocks` for how the
join limits shuffle size and avoids skew. Every n-gram in the corpus is counted, with no frequency
cutoff, and keyed by a 64-bit hash of its words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cotejo.llm.arrays import run_indices, positions_in_run, run_sums, runs, mix64
from cotejo.llm.blocks import Blocks, CorpusAggregation
from cotejo.llm.tables import doc_id, sanitized_text
from cotejo.llm.words import EncodedWords

SCORES_SCHEMA = "doc_id long, n_words long, n_backed_off long, n_unknown long, log10_score double, perplexity double"

# Reserved key for the total word count in the unigram table. It sorts before all other keys.
TOTAL_WORDS_KEY = np.zeros(1, np.uint64)


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row (`doc_id`, `text`) by how well the n-gram counts of `corpus` predict its lowercased words.

    A word's score is count(context and word) / count(context), using the longest context it was observed with,
    up to `order` - 1 preceding words in the same text. The score is multiplied by `backoff` for each context
    word dropped. Out-of-vocabulary words use 1 / (total words + 1) as their relative frequency.

    If `corpus` is omitted, scoring is leave-one-out: each row uses the counts from all other rows, so a text
    cannot inflate its own score. Copies of the text in other rows, including duplicate rows, still count.

    Returns one row per input row with `n_words`, `n_backed_off` (words scored with a shortened context),
    `n_unknown` (out-of-vocabulary words), the summed `log10_score`, and `perplexity`. A text that is null or has
    no words gets a score of 0 and a null perplexity. Long texts are not truncated, ids may be null or duplicated,
    and other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    blocks = Blocks(documents.select(doc_id(), sanitized_text()))
    corpus_blocks = None if corpus is None else Blocks(corpus.select(sanitized_text()))
    counts = [
        blocks.totals(
            CorpusAggregation(partial(_count_ngrams, n), _add, np.int64), corpus_blocks
        )
        for n in range(1, order + 1)
    ]
    return blocks.with_totals(
        counts, np.int64, partial(_score, backoff, corpus is None), SCORES_SCHEMA
    )


def _add(counts: np.ndarray, starts: np.ndarray, _: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, starts)


def _hash_words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = EncodedWords.of(rows["text"])
    lowercased = EncodedWords(
        pc.utf8_lower(words.vocabulary), words.codes, words.lengths
    )
    return lowercased.vocabulary_hashes()[words.codes], words.lengths


def _extract_ngrams(
    hashes: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each n-gram's last word, and the n-gram's hash key."""
    keys = hashes
    for offset in range(1, n):
        keys = mix64(keys[:-1]) + hashes[offset:]
    ends = np.flatnonzero(positions >= n - 1)
    return ends, np.maximum(keys[ends - (n - 1)], TOTAL_WORDS_KEY + 1)


def _count_ngrams(n: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes, lengths = _hash_words(rows)
    keys = np.sort(_extract_ngrams(hashes, positions_in_run(lengths), n)[1])
    starts, counts = runs(keys)
    if n == 1:
        return np.concatenate([TOTAL_WORDS_KEY, keys[starts]]), np.concatenate(
            [[len(keys)], counts]
        )
    return keys[starts], counts


def _lookup_ngram_counts(
    hashes: np.ndarray,
    positions: np.ndarray,
    doc_indices: np.ndarray | None,
    n: int,
    totals: np.ndarray,
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, excluding its own document if `doc_indices` is given."""
    ends, keys = _extract_ngrams(hashes, positions, n)
    order = np.argsort(keys)
    _, occurrences = runs(keys[order])
    ngram_indices = run_indices(occurrences)
    ends = np.sort(ngram_indices << 32 | ends[order]) & 0xFFFFFFFF
    ngram_counts = totals[ngram_indices]
    if doc_indices is not None:
        _, in_doc_counts = runs(ngram_indices, doc_indices[ends])
        ngram_counts -= np.repeat(in_doc_counts, in_doc_counts)
    counts = np.zeros(len(hashes), np.int64)
    counts[ends] = ngram_counts
    return counts


def _score(
    backoff: float, leave_own_out: bool, rows: pa.RecordBatch, totals: list[np.ndarray]
) -> pa.RecordBatch:
    hashes, lengths = _hash_words(rows)
    positions = positions_in_run(lengths)
    doc_indices = run_indices(lengths) if leave_own_out else None
    total_words, totals[0] = totals[0][0], totals[0][1:]

    context_counts = np.repeat(total_words - lengths * leave_own_out, lengths)
    frequency = 1 / (context_counts + 1)
    matched_order = np.zeros(len(hashes), np.int16)
    for n, table in enumerate(totals, 1):
        counts = _lookup_ngram_counts(hashes, positions, doc_indices, n, table)
        seen = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=frequency, where=seen)
        matched_order[seen] = n
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(positions + 1, len(totals)) - np.maximum(
        matched_order, 1
    )
    scores = run_sums(np.log10(frequency) + backoff_steps * np.log10(backoff), lengths)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_words": lengths,
            "n_backed_off": run_sums(backoff_steps > 0, lengths, np.int64),
            "n_unknown": run_sums(matched_order == 0, lengths, np.int64),
            "log10_score": scores,
            "perplexity": pa.array(
                10 ** (-scores / np.maximum(lengths, 1)), mask=lengths == 0
            ),
        }
    )
