"""Profile the raw cell values of uploads before any validation rule is applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from cotejo.functions.cells import null_if_empty
from cotejo.operators.extract import is_unreadable, kind_of
from cotejo.plans.layout import ADJUSTMENT_FIELDS, FIELD_COLUMNS
from cotejo.plans.lines import candidate_cells
from cotejo.sources.tables import scan_staged_lines


def _count_cells_where(condition: Column, count_col: str = "cells") -> Column:
    return coalesce(F.sum(when(condition, col(count_col))), lit(0))


def profile_fields(staged_lines: DataFrame) -> DataFrame:
    """Return one profile row for each of the 20 fields, computed over all candidate lines.

    Cells are grouped by trimmed value in a single shuffle, so each distinct value is parsed only once.
    """
    is_padded = col("cell").startswith(" ") | col("cell").endswith(" ")
    value_counts = (
        candidate_cells(staged_lines)
        .unpivot([], list(FIELD_COLUMNS), "field_name", "cell")
        .groupBy("field_name", trim("cell").alias("trimmed"))
        .agg(count("*").alias("cells"), count_if(is_padded).alias("padded"))
    )
    all_fields = staged_lines.sparkSession.range(1).select(
        explode(lit(list(FIELD_COLUMNS))).alias("field_name")
    )
    cleaned_value = null_if_empty(col("trimmed"))
    most_frequent = F.min(
        when(
            cleaned_value.isNotNull(),
            struct((-col("cells")).alias("rarity"), "trimmed"),
        )
    )
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            _count_cells_where(lit(True)).alias("line_count"),
            _count_cells_where(isnull("trimmed")).alias("missing_cells"),
            _count_cells_where(col("trimmed") == "").alias("blank_cells"),
            _count_cells_where(cleaned_value.isNotNull(), "padded").alias(
                "padded_cells"
            ),
            _count_cells_where(
                is_unreadable(
                    cleaned_value, kind_of(col("field_name"), ADJUSTMENT_FIELDS)
                )
            ).alias("unreadable_cells"),
            count(cleaned_value).alias("distinct_values"),
            F.max(length(cleaned_value)).alias("max_length"),
            most_frequent["trimmed"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload field's missing, blank, padded and unparseable cell counts and most frequent value.

    Values are compared as cleaned strings, so 1.0 and 1.00 differ. Frequency ties resolve to the smallest value.
    """
    return profile_fields(scan_staged_lines(spark, data_dir))
