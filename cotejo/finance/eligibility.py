"""Detect charges for members who had already withdrawn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, date_add, isnotnull, when

from cotejo.operators.asof import asof_join
from cotejo.plans.layout import CHARGE, INCLUSION, LINE_ID, USER
from cotejo.plans.lines import typed_lines_of_active_loads
from cotejo.plans.members import scan_clean_updates
from cotejo.sources.scratch import materialize

# Update types that start and end a membership.
ENROLMENT, WITHDRAWAL = "INGRESO", "RET"


def find_charges_after_withdrawal(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Find charges for members whose status was withdrawn as of the period start.

    A member is still covered on the withdrawal date, so a withdrawal takes effect the next day. An enrolment
    on either of those two days takes precedence.
    """
    update_type = col("tipo_novedad_diaria")
    day = col("fecha_novedad")
    start_col = "nov_fec_ini_periodo"
    daily_status = updates.filter(update_type.isin(ENROLMENT, WITHDRAWAL)).groupBy(
        USER, day
    )
    daily_status = daily_status.agg(
        bool_and(update_type == WITHDRAWAL).alias("has_left")
    )
    status_changes = daily_status.groupBy(
        USER, date_add(day, col("has_left").cast("int")).alias("in_effect")
    )
    status_changes = status_changes.agg(
        when(bool_and("has_left"), F.max(day)).alias("withdrawn_on")
    )
    charges = lines.filter(col("nov_tipo").isin(CHARGE, INCLUSION)).select(
        *LINE_ID, USER, start_col, "nov_valor_neto"
    )
    charges_with_status = asof_join(
        materialize(charges), status_changes, [USER], start_col, "in_effect"
    )
    return charges_with_status.filter(isnotnull("withdrawn_on")).select(
        *charges.columns, "withdrawn_on"
    )


def billed_after_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charges in active loads whose period starts after the member's withdrawal and before any re-enrolment."""
    return find_charges_after_withdrawal(
        typed_lines_of_active_loads(spark, data_dir),
        scan_clean_updates(spark, data_dir),
    )
