"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon holds mid-IDF terms, excluding both very common terms and rare ones that may be noise. A text's
*signature* is a hash of its sorted distinct lexicon terms, so it ignores order, repetition, case, punctuation
and out-of-lexicon terms. A single changed term changes the signature, so additional signatures are computed
over random subsets of the lexicon, some of which will exclude that term. Subset sizes decay geometrically: large
subsets match only for near-duplicates, and the fraction of matching signatures falls smoothly as texts diverge.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    size,
    try_divide,
    when,
    zip_with,
)

from cotejo.llm.arrays import (
    GOLDEN_GAMMA,
    positions_in_run,
    run_sums,
    runs,
    mix64,
    sorted_distinct,
    to_lists,
)
from cotejo.llm.tables import row_struct, sanitized_text, unpack_row_with_fields
from cotejo.llm.tasks import Chunks, map_partitions, stored, text_chunks
from cotejo.llm.words import EncodedWords
from cotejo.operators.joins import lookup
from cotejo.sources.workers import ship_library

# Stripped from both ends of a word to normalise it into a term.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»‘’“”„…–—"
# A task flushes its partial counts once it has buffered this many distinct terms.
COUNTS_PER_FLUSH = 1 << 21
NO_TERMS = 0


def build_idf_lexicon(
    documents: DataFrame,
    min_idf: float = math.log(5),
    max_idf: float = math.log(10_000),
) -> DataFrame:
    """Return a materialised table of the `term` hashes with an IDF between `min_idf` and `max_idf`, inclusive.

    IDF is ln(rows / rows containing the term), counting duplicate and empty rows. By default a term is kept if it
    occurs in at most a fifth of the rows and at least one in ten thousand. Regardless of corpus size, this bounds
    the lexicon at ten thousand times the average number of distinct terms per text.
    """
    texts = documents.select(sanitized_text())
    partial_counts = map_partitions(texts, _count_terms, "term long, rows long")
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("rows").alias("rows"))
    idf_df = doc_freqs.select(
        "term", log(lit(texts.count()) / col("rows")).alias("idf")
    )
    return stored(
        idf_df.filter(
            F.round("idf", 12).between(round(min_idf, 12), round(max_idf, 12))
        )
    )


@dataclass(frozen=True)
class IMatch:
    """Computes `signatures` hashes per text, the i-th over a random fraction `shrink` ** i of the lexicon.

    A lexicon of up to `max_broadcast_terms` terms is broadcast; a larger one is joined, with identical results.
    """

    signatures: int = 24
    shrink: float = 0.8
    max_broadcast_terms: int = 4_000_000

    def with_fingerprints(
        self, df: DataFrame, lexicon: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """Add or replace fingerprint columns. `columns` maps each output column to its input text column.

        A fingerprint is an array of signatures, with 0 where a subset contains none of the text's terms. It depends
        only on the text and the lexicon, so duplicate rows get the same fingerprint. A text with no lexicon terms
        falls back to all of its terms, so that such texts do not all match each other. Null texts and texts without
        words produce all zeros. Long texts are not truncated.
        """
        ship_library(df.sparkSession)
        if lexicon.count() > self.max_broadcast_terms:
            return self._by_join(df, lexicon, columns)
        terms = np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
        broadcast_terms = df.sparkSession.sparkContext.broadcast(terms)

        @arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return self._fingerprints(texts, broadcast_terms.value)

        return df.withColumns(
            {
                name: compute_fingerprints(sanitized_text(text))
                for name, text in columns.items()
            }
        )

    def _by_join(
        self, df: DataFrame, lexicon: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        @arrow_udf("array<long>")
        def hash_terms(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_lists(*_sorted_terms(_extract_terms(chunk)))
                    for chunk in text_chunks(texts)
                ]
            )

        @arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array, matched_terms: pa.Array) -> pa.Array:
            return self._fingerprints(
                texts, sorted_distinct(matched_terms.flatten().to_numpy())
            )

        indexed_df = stored(
            df.select(row_struct(), monotonically_increasing_id().alias("row_id"))
        )
        texts = {name: sanitized_text(f"row.{text}") for name, text in columns.items()}
        terms_df = indexed_df.select(
            "row_id", explode(hash_terms(concat_ws(" ", *texts.values()))).alias("term")
        )
        matched_df = lookup(terms_df, lexicon, ["term"], "left_semi", store=True)
        joined_df = indexed_df.join(
            matched_df.groupBy("row_id").agg(collect_list("term").alias("known")),
            "row_id",
            "left",
        )
        return unpack_row_with_fields(
            joined_df,
            {name: compute_fingerprints(text, "known") for name, text in texts.items()},
        )

    def _fingerprints(self, texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
        signatures = np.vstack(
            [self._sign(_extract_terms(chunk), lexicon) for chunk in text_chunks(texts)]
        )
        return to_lists(
            signatures.view(np.int64).ravel(), np.full(len(texts), self.signatures)
        )

    def _sign(self, words: EncodedWords, lexicon: np.ndarray) -> np.ndarray:
        terms, lengths = _sorted_terms(words, lexicon)
        signatures = np.empty((len(lengths), self.signatures), np.uint64)
        for subset in range(self.signatures):
            hashes = mix64(terms, subset)
            in_subset = hashes <= min(int(self.shrink**subset * 2**64), 2**64 - 1)
            counts = run_sums(in_subset, lengths, np.int32)
            signatures[:, subset] = run_sums(
                mix64(
                    hashes[in_subset]
                    + positions_in_run(counts).view(np.uint64) * GOLDEN_GAMMA
                ),
                counts,
            )
        return signatures


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures among subsets where either text has a term, or 1 if there are none."""
    comparisons = zip_with(
        left, right, lambda a, b: when((a != NO_TERMS) | (b != NO_TERMS), a == b)
    )
    match_flags = array_compact(comparisons)
    return coalesce(
        try_divide(size(array_remove(match_flags, False)), size(match_flags)), lit(1.0)
    )


def _extract_terms(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(texts)
    return words.respelled(pc.utf8_trim(pc.utf8_lower(words.vocabulary), PUNCTUATION))


def _sorted_terms(
    words: EncodedWords, lexicon: np.ndarray = np.empty(0, np.int64)
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes, ascending: those in the sorted `lexicon`, or all if none match."""
    hashes, rank = np.unique(
        words.vocabulary_hashes().view(np.int64), return_inverse=True
    )
    ranked = EncodedWords(words.vocabulary, rank[words.codes], words.lengths).distinct()
    in_lexicon = (
        np.searchsorted(lexicon, hashes, "right") > np.searchsorted(lexicon, hashes)
    )[ranked.codes]
    keep_mask = in_lexicon | np.repeat(
        run_sums(in_lexicon, ranked.lengths, np.int32) == 0, ranked.lengths
    )
    return hashes[ranked.codes[keep_mask]], run_sums(
        keep_mask, ranked.lengths, np.int32
    )


def _count_terms(chunks: Chunks) -> Iterator[pa.RecordBatch]:
    terms = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for chunk in chunks:
        words = _extract_terms(chunk["text"]).distinct()
        doc_freqs = np.bincount(words.codes, minlength=len(words.vocabulary))
        terms = np.append(
            terms, words.vocabulary_hashes().view(np.int64)[doc_freqs > 0]
        )
        order = np.argsort(terms, kind="stable")
        starts, _ = runs(terms[order])
        terms = terms[order[starts]]
        counts = np.add.reduceat(
            np.append(counts, doc_freqs[doc_freqs > 0])[order], starts
        )
        if len(terms) >= COUNTS_PER_FLUSH:
            yield pa.record_batch({"term": terms, "rows": counts})
            terms, counts = terms[:0], counts[:0]
    yield pa.record_batch({"term": terms, "rows": counts})
