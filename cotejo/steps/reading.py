"""Steps that parse JSON payloads, then clean and cast their cells to produce typed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    isnotnull,
    trim,
    when,
)

from cotejo.functions.cells import clean, full_match
from cotejo.operators.extract import READABLE, READERS, Kind, with_entries
from cotejo.plans.layout import FIELD_COLUMNS, LINE_ID, columns_of
from cotejo.plans.lines import candidate_cells, candidate_lines, typed_lines
from cotejo.sources.tables import scan_staged_lines


def _raw_cells(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FIELD_COLUMNS
) -> DataFrame:
    return payload_cells(spark, data_dir).unpivot(
        list(LINE_ID), list(columns), "field_name", "raw_text"
    )


def _typed_cells(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    return _raw_cells(spark, data_dir, columns_of(kind)).withColumn(
        "typed_value", READERS[kind](clean("raw_text"))
    )


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged row's payload is a JSON object and count its distinct keys."""
    parsed_df = with_entries(scan_staged_lines(spark, data_dir), "valor", "entries")
    key_count = array_size(array_distinct("entries.key"))
    return parsed_df.select(
        *LINE_ID, isnotnull("entries").alias("is_object"), key_count.alias("key_count")
    )


def payload_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 raw cell values of each candidate line."""
    return candidate_cells(scan_staged_lines(spark, data_dir)).select(
        *LINE_ID, *FIELD_COLUMNS
    )


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells with leading or trailing spaces, before and after trimming."""
    cells = _raw_cells(spark, data_dir).withColumn("trimmed_text", trim("raw_text"))
    return cells.filter(col("trimmed_text") != col("raw_text"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells that are normalized to null because they are empty or contain only spaces."""
    return _raw_cells(spark, data_dir).filter(
        isnotnull("raw_text") & clean("raw_text").isNull()
    )


def cast_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric cell with its exact decimal value, or null if it is blank or unparseable."""
    return _typed_cells(spark, data_dir, Kind.NUMBER)


def cast_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date cell with its parsed date, or null if it is blank or unparseable."""
    return _typed_cells(spark, data_dir, Kind.DATE)


def converted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the line number to a string, and days and location codes to the integers other systems store."""
    return typed_lines(spark, data_dir).select(
        "load_id",
        col("linea").cast("string").alias("line_text"),
        col("nov_dias_cobrados").cast("bigint").alias("whole_days"),
        *(
            when(full_match(col(name), "[0-9]{1,9}"), col(name).cast("int")).alias(
                f"{name}_number"
            )
            for name in ("ser_dpto", "ser_ciudad")
        ),
    )


def extract_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate line's typed fields and a parse success flag, including unparseable lines."""
    return candidate_lines(scan_staged_lines(spark, data_dir)).select(
        *LINE_ID, *FIELD_COLUMNS, READABLE
    )


def derive_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's billing start date and the year and month derived from it."""
    return typed_lines(spark, data_dir).select(
        *LINE_ID, "nov_fec_ini_facturacion", "anio", "mes"
    )


def lines_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per billing year and month, including a null group for lines without a billing start date."""
    return (
        typed_lines(spark, data_dir)
        .groupBy("anio", "mes")
        .agg(count("*").alias("line_count"))
    )
