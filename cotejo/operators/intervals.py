"""Find date interval overlaps with a sweep line over endpoints, avoiding a self-join or one row per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    lead,
    lit,
    stack,
    unix_date,
)


def coverage(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Return each key's segments (start `day`, length `days`) with a constant number of open intervals (`depth`).

    `day` counts from the Unix epoch. Intervals are inclusive, and those with null or reversed endpoints are
    ignored. Endpoints are aggregated per day first, so window size is bounded by distinct dates, not row count.
    """
    valid = df.dropna(subset=list(keys)).filter(col(start) <= col(end))
    events = stack(lit(2), unix_date(start), lit(1), unix_date(end) + 1, lit(-1))
    deltas = (
        valid.select(*keys, events.alias("day", "step"))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*keys).orderBy("day")
    return deltas.withColumns(
        {
            "depth": F.sum("step").over(window),
            "days": lead("day").over(window) - col("day"),
        }
    )


def overlap_runs(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Return each key's maximal date ranges covered by two or more intervals, with `peak` depth and `excess_days`."""
    depth = col("depth")
    is_run_start = depth - col("step") < 2
    return (
        coverage(df, keys, start, end)
        .filter(depth >= 2)
        .withColumn(
            "run", count_if(is_run_start).over(Window.partitionBy(*keys).orderBy("day"))
        )
        .groupBy(*keys, "run")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_day"),
            date_from_unix_date(F.max(col("day") + col("days") - 1)).alias("last_day"),
            F.max(depth).alias("peak"),
            F.sum((depth - 1) * col("days")).alias("excess_days"),
        )
        .drop("run")
    )
