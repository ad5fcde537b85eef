"""Detect business keys that are billed more than once, within a load or across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by

from cotejo.functions.money import total
from cotejo.plans.layout import BUSINESS_KEY
from cotejo.plans.lines import typed_lines, typed_lines_of_active_loads
from cotejo.plans.verdicts import DUPLICATE_KEY


def find_duplicates_within_loads(lines: DataFrame) -> DataFrame:
    """Return one row per load and business key with two or more lines, ignoring keys that contain nulls."""
    return (
        lines.dropna(subset=list(BUSINESS_KEY))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            count("*").alias("cnt_duplicados"),
            count_distinct("ben_id").alias("beneficiary_count"),
            F.min("linea").alias("first_linea"),
            F.max("linea").alias("last_linea"),
        )
        .filter(col("cnt_duplicados") > 1)
    )


def find_duplicates_across_loads(lines: DataFrame) -> DataFrame:
    """Return one row per business key found in two or more loads, ignoring keys that contain nulls."""
    return (
        lines.dropna(subset=list(BUSINESS_KEY))
        .groupBy(*DUPLICATE_KEY)
        .agg(count("*").alias("lines"), total("nov_valor_neto").alias("net"))
        .groupBy(*BUSINESS_KEY)
        .agg(
            count("*").alias("load_count"),
            F.sum("lines").alias("line_count"),
            F.min("load_id").alias("first_load_id"),
            F.max("load_id").alias("last_load_id"),
            (F.sum("net") - min_by("net", "load_id")).alias("rebilled_net"),
        )
        .filter(col("load_count") > 1)
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report business keys duplicated within a load, with their distinct beneficiary counts."""
    return find_duplicates_within_loads(typed_lines(spark, data_dir))


def cross_load_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adjustments billed in multiple active loads, with the net amount rebilled after the first load."""
    return find_duplicates_across_loads(typed_lines_of_active_loads(spark, data_dir))
