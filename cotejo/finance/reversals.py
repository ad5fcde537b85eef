"""Match credits to the charges that they reverse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, when

from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.layout import CHARGE, CREDIT, LINE_ID, PERIOD, USER
from cotejo.plans.lines import typed_lines_of_active_loads
from cotejo.plans.verdicts import accepted_lines
from cotejo.sources.scratch import materialize

_MATCH_KEY = (USER, *PERIOD, "amount")


def match_reversals(lines: DataFrame) -> DataFrame:
    """Match the n-th accepted credit to the n-th accepted charge with the same user, period and absolute amount.

    The type is part of the business key, so other types can be filtered out before duplicates are counted.
    """
    charges_and_credits = lines.filter(col("nov_tipo").isin(CHARGE, CREDIT))
    accepted = accepted_lines(
        charges_and_credits, *LINE_ID, USER, *PERIOD, "nov_tipo", "nov_valor_neto"
    )
    entries = materialize(
        accepted.withColumn("amount", F.abs("nov_valor_neto")).dropna(
            subset=[USER, "amount"]
        )
    )
    ordered_entries = OrderedGroups(
        entries, [*_MATCH_KEY, "nov_tipo"], ["load_id", asc_nulls_last("linea")]
    )
    pivot_columns = [
        F.max(when(col("nov_tipo") == adjustment_type, col(name))).alias(prefix + name)
        for adjustment_type, prefix in ((CREDIT, ""), (CHARGE, "charge_"))
        for name in LINE_ID
    ]
    matches = (
        ordered_entries.row_number("turn")
        .rows()
        .groupBy(*_MATCH_KEY, "turn")
        .agg(*pivot_columns)
    )
    return matches.filter(isnotnull("load_id")).select(
        *LINE_ID, *_MATCH_KEY, "charge_load_id", "charge_linea"
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each accepted credit in an active load with the charge it reverses, or nulls if it is unmatched."""
    return match_reversals(typed_lines_of_active_loads(spark, data_dir))
