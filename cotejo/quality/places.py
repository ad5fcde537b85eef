"""Validate geo codes against the reference table; the audit only checks their format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from cotejo.operators.joins import lookup
from cotejo.operators.rules import required
from cotejo.plans.lines import typed_lines
from cotejo.plans.verdicts import is_ok, judged_lines, malformed_place
from cotejo.sources.tables import read_table

PLACE = ("ser_dpto", "ser_ciudad")


def check_places(validated_lines: DataFrame, geo_codes: DataFrame) -> DataFrame:
    """Classify each department/city code pair. Lines are aggregated per pair before the joins."""
    pair_counts = validated_lines.groupBy(*PLACE).agg(
        count("*").alias("line_count"), count_if(is_ok()).alias("ok_lines")
    )
    departments = geo_codes.select(
        "ser_dpto", lit(True).alias("department_exists")
    ).distinct()
    status = (
        when(malformed_place(), "malformed")
        .when(required(*PLACE), "incomplete")
        .when(isnotnull("nombre_ciudad"), "known")
        .when(col("department_exists"), "unknown_city")
        .otherwise("unknown_department")
    )
    return lookup(
        lookup(pair_counts, geo_codes, PLACE), departments, ["ser_dpto"]
    ).select(
        *PLACE,
        status.alias("geo_status"),
        when(status == "known", col("nombre_ciudad")).alias("nombre_ciudad"),
        "line_count",
        "ok_lines",
    )


def geo_code_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geo code pair in use with its lookup status, exposing well-formed but unknown codes."""
    validated_lines = judged_lines(typed_lines(spark, data_dir), *PLACE)
    return check_places(validated_lines, read_table(spark, data_dir, "geo_codes"))
