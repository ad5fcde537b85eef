"""Corpus tables, read from `<data_dir>/<name>.parquet` with explicit schemas, plus column and sampling helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cotejo import settings
from cotejo.sources.tables import read_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if location := settings.table_location(spark, name):
        return read_location(spark, location)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text(col_name: str = "text") -> Column:
    """Return the column as `text`, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        "text"
    )


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row_with_fields(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Unpack the `row` struct into top-level columns, adding or replacing `fields`."""
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value strictly between 0 and 1, hashed from `columns` so reruns are reproducible."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows from a materialized DataFrame by hashing its unique `key`.

    Rows are prefiltered within each partition, so the task applying the final limit sees about 2 * `max_rows` rows.
    """
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(key) < fraction)
        .orderBy(deterministic_uniform(key), key)
        .limit(max_rows)
    )
