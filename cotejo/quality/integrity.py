"""Check that the staging table is complete and consistent with the load catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sha2,
    shiftright,
    unhex,
    when,
)

from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

_ROW_COUNTS = ("staged_rows", "unnumbered_rows", "repeated_rows", "conflicting_numbers")


def _counts_per_line_number(staged: DataFrame) -> DataFrame:
    """Count rows per load and line number. Payloads are compared by hash to avoid shuffling them."""
    versions = staged.groupBy(
        "load_id", "linea", "estado", unhex(sha2("valor", 256))
    ).count()
    has_line_number = isnotnull("linea")
    return versions.groupBy("load_id", "linea").agg(
        F.sum("count").alias("staged_rows"),
        when(has_line_number, 0).otherwise(F.sum("count")).alias("unnumbered_rows"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        (has_line_number & (count("*") > 1))
        .cast("bigint")
        .alias("conflicting_numbers"),
    )


def _counts_per_block(line_counts: DataFrame) -> DataFrame:
    """Roll up the counts into blocks of 32 line numbers, adding how many are `used` and how many `runs` start.

    Each block is a bitmap whose bit 0 carries over the last line number of the previous block. This allows
    runs of consecutive numbers to be counted without sorting the load.
    """
    bit = pmod("linea", lit(32)) + 1
    block = shiftright("linea", 5)
    is_own_block = col("own")
    bit_rows = line_counts.withColumn(
        "own", explode(when(bit == 32, lit([True, False])).otherwise(lit([True])))
    )
    bit_rows = bit_rows.withColumn(
        "bit", when(is_own_block, bit).otherwise(0).cast("int")
    )
    bitmap = expr("bit_or(shiftleft(1L, bit))")
    used_bits = shiftright(bitmap, 1)
    return bit_rows.groupBy(
        "load_id", when(is_own_block, block).otherwise(block + 1).alias("block")
    ).agg(
        *(F.sum(when(is_own_block, col(name))).alias(name) for name in _ROW_COUNTS),
        F.min("linea").alias("lowest"),
        F.max("linea").alias("highest"),
        bit_count(used_bits).alias("used"),
        bit_count(used_bits.bitwiseAND(bitwise_not(bitmap))).alias("runs"),
    )


def check_staging(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Return integrity counts for each load ID in either table. Rows with a null ID are grouped as one load."""
    catalog_entries = loads.select("load_id", lit(1).alias("catalog_rows"))
    span = F.max("highest").cast("decimal(20,0)") - F.min("lowest") + 1
    totals = {name: F.sum(name) for name in ("catalog_rows", *_ROW_COUNTS)}
    totals |= {
        "gap_count": F.sum("runs") - 1,
        "missing_numbers": (span - F.sum("used")).cast("bigint"),
    }
    return (
        _counts_per_block(_counts_per_line_number(staged))
        .unionByName(catalog_entries, allowMissingColumns=True)
        .groupBy("load_id")
        .agg(*(coalesce(value, lit(0)).alias(name) for name, value in totals.items()))
    )


def staging_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows, staged rows, duplicate rows and conflicting or missing line numbers per load.

    A load with no catalog rows is orphaned, and one with no staged rows is empty. A line number is conflicting
    if distinct rows share it. A gap is a run of unused line numbers between a load's minimum and maximum.
    """
    return check_staging(
        scan_staged_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )
