"""Discrepancies between declared and recomputed amounts: likely causes, largest gaps and tolerance sensitivity."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from cotejo.functions.cells import NUMBER
from cotejo.functions.money import (
    TOTAL,
    zero_if_null,
    percent_of,
    to_reported_money,
    total,
    within_tolerance,
)
from cotejo.plans.amounts import (
    AMOUNT_INPUTS,
    DEFAULT_TOLERANCE,
    DISCOUNTED,
    GROSS,
    NET,
    TAX_RATE,
    STAGES,
    TAX,
    Stage,
    reconcile_per_tax_rate,
    reconciled_matches,
)
from cotejo.plans.layout import LINE_ID, USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import scan_clean_updates
from cotejo.plans.verdicts import materialize_checked_lines, finalize_verdicts, is_ok
from cotejo.sources.scratch import ROW_ID

UNIT_ROUNDING_TOLERANCE = Decimal("0.50")
TOP_GAPS_PER_MONTH = 20
CANDIDATE_TOLERANCES = tuple(
    map(Decimal, ("0", "0.01", "0.02", "0.1", "0.5", "1", "100"))
)


def _finding_if_failed(stage: Stage) -> Column:
    finding = struct(
        lit(stage.name).alias("first_stage"),
        col(stage.declared).alias("declared_amount"),
        col(stage.recomputed).alias("recomputed_amount"),
    )
    return when(~col(stage.flag), array(finding))


def explain_mismatches(reconciled: DataFrame) -> DataFrame:
    """Classify the first failed stage of each reconciled row by checking common billing errors in order."""
    mismatches = reconciled.select(
        "*", inline(coalesce(*map(_finding_if_failed, STAGES)))
    )
    stage = col("first_stage")
    declared = col("declared_amount")
    recomputed = col("recomputed_amount")
    gross = col(GROSS.recomputed)
    cause = (
        when(declared.isNull(), "missing")
        .when(
            within_tolerance(declared, recomputed, UNIT_ROUNDING_TOLERANCE), "rounding"
        )
        .when(within_tolerance(-declared, recomputed), "sign")
        .when(
            (stage == DISCOUNTED.name)
            & within_tolerance(declared, gross - zero_if_null("nov_descuento")),
            "discount_sign",
        )
        .when((stage == TAX.name) & isnull(TAX_RATE), "no_rate")
        .when(
            (stage == TAX.name)
            & within_tolerance(declared, percent_of(gross, TAX_RATE)),
            "tax_on_gross",
        )
        .otherwise("other")
    )
    report_amount = to_reported_money(recomputed).alias("recomputed_amount")
    return mismatches.select(
        *LINE_ID, TAX_RATE, stage, declared, report_amount, cause.alias("cause")
    )


def get_largest_net_gaps(
    lines: DataFrame, updates: DataFrame, per_month: int = TOP_GAPS_PER_MONTH
) -> DataFrame:
    """Return each month's top `per_month` accepted lines, ranked by the gap to their closest recomputed net.

    Spark applies the rank limit before the shuffle, so each task sends only its own top rows.
    """
    window = Window.partitionBy("anio", "mes").orderBy(
        desc("net_gap"), *map(asc_nulls_last, (*LINE_ID, USER))
    )
    checked = materialize_checked_lines(lines, *LINE_ID, USER, *AMOUNT_INPUTS)
    return (
        reconcile_per_tax_rate(
            finalize_verdicts(checked).filter(is_ok()), updates, like=checked
        )
        .groupBy(ROW_ID, "anio", "mes", *LINE_ID, USER)
        .agg(F.min(NET.gap()).cast(TOTAL).alias("net_gap"))
        .filter(col("net_gap") > DEFAULT_TOLERANCE)
        .select(
            "anio",
            "mes",
            row_number().over(window).alias("gap_rank"),
            *LINE_ID,
            USER,
            "net_gap"
        )
        .filter(col("gap_rank") <= per_month)
    )


def evaluate_tolerances(
    reconciled: DataFrame, tolerances: tuple[Decimal, ...] = CANDIDATE_TOLERANCES
) -> DataFrame:
    """Count the `reconcile_per_tax_rate` rows that pass each check, and all four together, at each tolerance.

    Weighted rows are pre-aggregated by the tightest tolerance they pass, so the cumulative sums run over only
    a few buckets.
    """
    gaps = {stage.name: stage.gap() for stage in STAGES}
    gaps["all"] = greatest(*gaps.values())
    difference = col("difference")
    weight = col("weight")
    tightest = coalesce(
        *(when(difference <= tolerance, tolerance) for tolerance in sorted(tolerances))
    )
    buckets = (
        reconciled.select(weight, *(gap.alias(name) for name, gap in gaps.items()))
        .unpivot("weight", list(gaps), "check_name", "difference")
        .groupBy("check_name", tightest.alias("tightest"))
        .agg(
            F.sum(weight).alias("rows"),
            total(when(tightest.isNotNull(), difference) * weight).alias("difference"),
        )
    )
    all_checks = reconciled.sparkSession.range(1).select(
        explode(lit(list(gaps))).alias("check_name")
    )
    passes = col("tightest") <= col("tol_montos")
    return (
        buckets.unionByName(
            all_checks.withColumn("rows", lit(0)), allowMissingColumns=True
        )
        .withColumn(
            "tol_montos",
            explode(array([lit(tolerance).cast(NUMBER) for tolerance in tolerances])),
        )
        .groupBy("check_name", "tol_montos")
        .agg(
            F.sum("rows").alias("report_rows"),
            F.sum(when(passes, col("rows")).otherwise(0)).alias("passing_rows"),
            total(when(passes, difference)).alias("passed_difference"),
        )
    )


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failed reconciliation stage and the likely cause of each amount mismatch.

    Causes are a missing amount, rounding to whole units, a wrong sign, a discount subtracted instead of
    added, tax without a known rate, tax calculated on the gross amount, and other.
    """
    return explain_mismatches(
        reconciled_matches(
            typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir)
        )
    )


def top_discrepancies(
    spark: SparkSession, data_dir: str, per_month: int = TOP_GAPS_PER_MONTH
) -> DataFrame:
    """List for review each billing month's accepted lines whose net differs most from the closest recomputed net."""
    return get_largest_net_gaps(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir), per_month
    )


def tolerance_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report rows that would pass each amount check at each candidate tolerance, and sum their error."""
    lines = typed_lines(spark, data_dir).select(USER, *AMOUNT_INPUTS)
    return evaluate_tolerances(
        reconcile_per_tax_rate(lines, scan_clean_updates(spark, data_dir))
    )
