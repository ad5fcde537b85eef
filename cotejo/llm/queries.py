"""Corpus commands. Each applies one operator with standard parameters to a whole table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from cotejo.llm.backoff import compute_backoff_scores
from cotejo.llm.imatch import IMatch, build_idf_lexicon
from cotejo.llm.mixing import SourceMixer
from cotejo.llm.packing import pack_in_hilbert_order
from cotejo.llm.quality import MIN_SCORE, QualityClassifier
from cotejo.llm.repeats import find_duplicate_spans
from cotejo.llm.search import find_top_k_matches
from cotejo.llm.simhash import simhash_components
from cotejo.llm.tables import read_corpus_table
from cotejo.llm.token_files import read_token_files, write_token_files
from cotejo.sources.scratch import scratch_folder

END_ID = 2
STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TRAINING_MIX = SourceMixer(weights=(3, 1, 2), volume=1.5, max_epochs=2)
FOLDS = 5

# DuckDB reference query for `nearest_embeddings`, written for clarity rather than scale.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.components, v.components)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def to_hex(value: Column) -> Column:
    """Format a long as an unsigned, 16-digit lowercase hex string."""
    return lower(lpad(F.hex(value), 16, "0"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels are excluded from training to measure accuracy."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return QualityClassifier.train(documents, labels.filter(~is_held_out()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures, using a lexicon built from the whole corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    fingerprinted = IMatch().with_fingerprints(
        documents, build_idf_lexicon(documents), {"fingerprint": "text"}
    )
    return fingerprinted.select("doc_id", "fingerprint")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's holdout flag, score and predicted label."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = train_quality_classifier(documents, data_dir).with_scores(documents)
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Compute each document's stupid-backoff score and perplexity from the n-gram counts of all other documents."""
    return compute_backoff_scores(
        read_corpus_table(spark, data_dir, "documents"), order=order
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component, at Hamming distance up to 3."""
    groups = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex(col("fingerprint")))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return find_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size, capped at two epochs."""
    plan = TRAINING_MIX.plan(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def tokenized_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and return each document's offset, length and checksum."""
    token_dir = out_dir or scratch_folder(spark)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        token_dir,
        STORAGE_TOKENIZER,
        END_ID,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, sequence_length: int = 4096
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_in_hilbert_order(
        documents, PACKING_TOKENIZER, END_ID, sequence_length
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_step: int = 50
) -> DataFrame:
    """Find the exact top `k` matches for ids divisible by `query_step`, with embeddings quantized to units of 1/256."""
    quantized = transform("embedding", lambda x: _floor_or_null(x.cast("double") * 256))
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return find_top_k_matches(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def _floor_or_null(value: Column) -> Column:
    """Floor finite values. Return null for NaN and infinity, which `floor` alone would turn into numbers."""
    return when(F.abs(value) < float("inf"), floor(value))
