"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first, so that a good document is never dropped as a duplicate of a low-quality one.
Document-level deduplication runs before span-level deduplication, which leaves far less text to sort. Sources are
mixed based on the data that remains, and then packed.

Each stage takes the session, the previous stage's output, and the input table directory.
All but the last return the columns of `documents` and pass through any extra columns, regardless of name. No stage
truncates long texts or depends on `lang` or `n_chars`, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cotejo.llm.packing import pack_in_hilbert_order
from cotejo.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    TRAINING_MIX,
    train_quality_classifier,
)
from cotejo.llm.repeats import remove_duplicate_spans
from cotejo.llm.simhash import drop_near_duplicates
from cotejo.llm.tables import read_corpus_table
from cotejo.sources.scratch import scratch_folder, scratch_scope
from cotejo.sources.versions import current_version, has_version, new_version


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on these documents and the `labels` table, and drop those that it rejects.

    Rows are scored on text alone, with null treated as empty, so duplicate rows are kept or dropped together. The
    threshold is inclusive. If there are no labels, all rows are kept.
    """
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each near-duplicate cluster.

    Documents are ordered by id, nulls last, with ties broken by text hash; only one of several identical rows is
    kept. Null texts and texts with no words count as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that appear in an earlier document, and recompute `n_chars`.

    Null ids sort last, and rows with the same id, including identical rows, are not deduplicated against each other.
    A document is dropped if all its text is removed, but kept if its text was already null or empty.
    """
    return remove_duplicate_spans(docs, min_length=50).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training mix.

    Copies keep their id, even if null. A null source is treated as a separate source, and null texts and texts with
    no words are excluded. Duplicate rows count individually and tie in the sampling order, so a source's budget may
    cover only some of them.
    """
    return TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the chunks with their token ids.

    A null or empty text yields only the end token, and duplicate rows are each packed. Ties on the Hilbert curve are
    broken by id, nulls first. Columns other than `doc_id` and `text` are ignored.
    """
    return pack_in_hilbert_order(docs, PACKING_TOKENIZER, END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output as Parquet and cleaning up its scratch tables.

    If `out_dir` is given, outputs are checkpointed there and an interrupted run resumes after its last completed
    stage. The checkpoints are only valid for the same input, so use a new directory when the tables change.
    """
    out_dir = out_dir or scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{out_dir}/{name}"
        if not has_version(spark, stage_dir):
            with new_version(spark, stage_dir) as output_path, scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(current_version(spark, stage_dir))
    return docs
