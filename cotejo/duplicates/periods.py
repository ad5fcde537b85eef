"""Detect days for which a user was billed the same adjustment type more than once."""

from pyspark.sql import DataFrame, SparkSession

from cotejo.operators.intervals import overlap_runs
from cotejo.plans.layout import PERIOD, USER
from cotejo.plans.lines import typed_lines_of_active_loads


def find_double_billed_days(lines: DataFrame) -> DataFrame:
    return overlap_runs(lines, [USER, "nov_tipo"], *PERIOD).withColumnRenamed(
        "peak", "peak_lines"
    )


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges where lines in active loads overlap for the same user and adjustment type.

    `peak_lines` is the maximum line count on any day in the range, and `excess_days` counts each billing of a
    day after the first.
    """
    return find_double_billed_days(typed_lines_of_active_loads(spark, data_dir))
