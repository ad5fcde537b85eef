"""Monetary unit sampling: select lines for review with probability proportional to their amount."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    explode,
    lit,
    sequence,
    when,
)

from cotejo.functions.money import TOTAL, total
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.layout import LINE_ID
from cotejo.plans.lines import typed_lines
from cotejo.plans.verdicts import accepted_lines
from cotejo.sources.scratch import materialize

DEFAULT_SAMPLE_SIZE = 200


def sample_by_amount(lines: DataFrame, draws: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Split the cumulative absolute amount into `draws` equal intervals and sample the line at each midpoint."""
    population = lines.select(*LINE_ID, F.abs("nov_valor_neto").alias("amount"))
    population = materialize(population.filter(col("amount") > 0))
    total_amount = lit(population.agg(total("amount")).first()[0])

    def count_draws_up_to(amount: Column) -> Column:
        return call_function(
            "div", amount * (2 * draws) + total_amount, 2 * total_amount
        ).cast("int")

    ordered = OrderedGroups(
        population, [], ["load_id", asc_nulls_last("linea"), "amount"]
    )
    running_amount = col("running_amount")
    first_draw = count_draws_up_to(running_amount - col("amount")) + 1
    last_draw = count_draws_up_to(running_amount)
    draw_numbers = explode(
        when(first_draw <= last_draw, sequence(first_draw, last_draw))
    )
    running_totals = ordered.running_sum(
        "running_amount", col("amount").cast(TOTAL)
    ).rows()
    return running_totals.select(
        draw_numbers.alias("draw_number"), *LINE_ID, "amount", running_amount
    )


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, draws: int = DEFAULT_SAMPLE_SIZE
) -> DataFrame:
    """Draw a deterministic sample of accepted lines for manual review, weighted by absolute declared net amount.

    A line worth at least the total divided by `draws` is always selected, and may be selected more than once.
    """
    return sample_by_amount(
        accepted_lines(typed_lines(spark, data_dir), *LINE_ID, "nov_valor_neto"), draws
    )
