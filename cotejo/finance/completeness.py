"""Detect unbilled member updates, which auditing the billing lines alone cannot reveal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnotnull, lit, stack, when

from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.layout import PERIOD, USER
from cotejo.plans.lines import typed_lines_of_active_loads
from cotejo.plans.members import scan_clean_updates
from cotejo.plans.verdicts import is_ok, judged_lines
from cotejo.sources.scratch import materialize

# Within a day, period starts sort before events and period ends sort after them, so both bounds are inclusive.
OPENS, EVENT, CLOSES = 1, 0, -1


def find_uncovered_events(validated: DataFrame, updates: DataFrame) -> DataFrame:
    """Find updates that no accepted line covers.

    A sweep line keeps a running count of each user's open periods, which avoids a range join of lines to events.
    """
    start, end = map(col, PERIOD)
    boundaries = stack(lit(2), start, lit(OPENS), end, lit(CLOSES)).alias(
        "fecha_novedad", "step"
    )
    deltas = validated.filter(isnotnull(USER) & (start <= end)).select(
        USER, is_ok().alias("accepted"), boundaries
    )
    dated_updates = updates.filter(isnotnull("fecha_novedad"))
    events = dated_updates.groupBy(
        USER, col("tipo_novedad_diaria").alias("tipo_novedad"), "fecha_novedad"
    )
    events = events.agg(count("*").alias("update_count"))
    timeline = materialize(
        deltas.unionByName(
            events.withColumn("step", lit(EVENT)), allowMissingColumns=True
        )
    )
    running_counts = (
        OrderedGroups(timeline, [USER], ["fecha_novedad", desc("step")])
        .running_sum("accepted_lines", when(col("accepted"), col("step")).otherwise(0))
        .running_sum("rejected_lines", when(~col("accepted"), col("step")).otherwise(0))
    )
    uncovered = running_counts.rows().filter(
        (col("step") == EVENT) & (col("accepted_lines") == 0)
    )
    return uncovered.select(*events.columns, "rejected_lines")


def unbilled_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member updates not covered by the adjustment period of any accepted line in an active load.

    `rejected_lines` counts the lines that would have covered the update if they had been accepted.
    """
    validated = judged_lines(
        typed_lines_of_active_loads(spark, data_dir), USER, *PERIOD
    )
    return find_uncovered_events(validated, scan_clean_updates(spark, data_dir))
