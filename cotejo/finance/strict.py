"""Reconciliations that return one result per line, unlike the report, which returns one per matching update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from cotejo.functions.calendar import days_covered
from cotejo.operators.asof import asof_join
from cotejo.plans.amounts import (
    AMOUNT_INPUTS,
    TAX_RATE,
    RECONCILED_COLUMNS,
    cast_report_amounts,
    reconcile,
)
from cotejo.plans.evidence import line_evidence
from cotejo.plans.layout import LINE_ID, PERIOD, USER, VERDICT
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import MemberSources, scan_clean_updates
from cotejo.plans.verdicts import is_ok, with_verdict
from cotejo.sources.tables import scan_staged_lines


def validate_strictly(lines: DataFrame, members: MemberSources) -> DataFrame:
    """Label each materialized line with the first check it fails, or `pass`."""
    status = (
        when(~is_ok(), "rules")
        .when(col("update_count") == 0, "unmatched")
        .when(~col("amounts_ok"), "amounts")
        .when(~col("both_ok"), "identity")
        .otherwise("pass")
    )
    evidence = line_evidence(
        with_verdict(lines), members, *LINE_ID, USER, VERDICT, like=lines
    )
    return evidence.select(
        *LINE_ID, USER, "update_count", status.alias("strict_status")
    )


def reconcile_as_of(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile materialized lines against the latest update on or before their period end.

    Ties between updates on the same day are broken by the highest signed tax rate.
    """
    rates = updates.groupBy(USER, "fecha_novedad").agg(F.max(TAX_RATE).alias(TAX_RATE))
    lines_with_rate = asof_join(
        lines, rates, [USER], "nov_fec_fin_periodo", "fecha_novedad"
    )
    return cast_report_amounts(reconcile(lines_with_rate)).select(
        *LINE_ID, USER, "fecha_novedad", *RECONCILED_COLUMNS
    )


def reconcile_days(
    lines: DataFrame, updates: DataFrame, day_tolerance: int = 0
) -> DataFrame:
    """Compare billed days with the period length and the days worked.

    Days worked come from the earliest update in the adjustment period that has a non-null value.
    """
    updates_with_days = updates.filter(isnotnull("mv_dias_laborados"))
    worked_days = updates_with_days.groupBy(USER, "fecha_novedad").agg(
        F.max("mv_dias_laborados").alias("stated_days")
    )
    joined = asof_join(
        lines, worked_days, [USER], "nov_fec_ini_periodo", "fecha_novedad", forward=True
    )
    expected = {
        "period_days": days_covered(*PERIOD),
        "days_worked": when(
            col("fecha_novedad") <= col("nov_fec_fin_periodo"), col("stated_days")
        ),
    }
    billed_days = col("nov_dias_cobrados")
    checks = {
        f"{name}_ok": F.abs(billed_days - days) <= day_tolerance
        for name, days in expected.items()
    }
    return joined.withColumns(expected | checks).select(
        *LINE_ID, USER, billed_days, *expected, *checks
    )


def strict_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one status per line, additionally requiring an update that matches both its amounts and its identity.

    The status is the first failed check (`rules`, `unmatched`, `amounts`, `identity`), or `pass` if none fail.
    """
    return validate_strictly(
        materialize_lines(scan_staged_lines(spark, data_dir)),
        MemberSources.scan(spark, data_dir),
    )


def asof_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each line once, using the tax rate in effect at the end of its adjustment period.

    A line with no update on or before that date is reconciled without tax.
    """
    lines = materialize_lines(
        scan_staged_lines(spark, data_dir),
        *LINE_ID,
        USER,
        *AMOUNT_INPUTS,
        "nov_fec_fin_periodo",
    )
    return reconcile_as_of(lines, scan_clean_updates(spark, data_dir))


def day_count_reconciliation(
    spark: SparkSession, data_dir: str, day_tolerance: int = 0
) -> DataFrame:
    """Compare the days billed on each line with its period length and with the days worked.

    A check is null when either of its inputs is null.
    """
    lines = materialize_lines(
        scan_staged_lines(spark, data_dir), *LINE_ID, USER, "nov_dias_cobrados", *PERIOD
    )
    return reconcile_days(lines, scan_clean_updates(spark, data_dir), day_tolerance)
