"""Exact quantiles of weighted values in groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.sources.scratch import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Materialize each group's distinct `value`s with their total `weight`, which defaults to the row count."""
    total_weight = count("*") if weight is None else F.sum(weight)
    return materialize(
        df.groupBy(*keys, value.alias("value")).agg(total_weight.alias("weight"))
    )


def quantiles(
    histogram_df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the lowest `value` in a `histogram` whose cumulative weight reaches each `percent`, per group.

    Spark's exact percentiles buffer an entire group, and its approximate ones convert to doubles.
    This keeps full precision without holding a group in memory. `value_count` is the group's total weight.
    """
    totals = histogram_df.groupBy(*keys).agg(F.sum("weight").alias("value_count"))
    cumulative = (
        OrderedGroups(histogram_df, keys, ["value"])
        .running_sum("reached", col("weight"))
        .rows()
    )
    target = col("percent") * col("value_count")
    cumulative_weight = col("reached")
    return (
        lookup(cumulative, totals, keys, "inner", like=histogram_df)
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(
            ((cumulative_weight - col("weight")) * 100 < target)
            & (target <= cumulative_weight * 100)
        )
        .select(*keys, "percent", "value_count", "value")
    )
