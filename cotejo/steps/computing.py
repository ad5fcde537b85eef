"""Steps that recompute the four amounts and compare them with the declared values, stage by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cotejo.functions.money import (
    effective_rate,
    zero_if_null,
    percent_of,
    round_to_cents,
)
from cotejo.plans.amounts import (
    AMOUNT_INPUTS,
    DEFAULT_TOLERANCE,
    DISCOUNTED,
    FLAG_COLUMNS,
    GROSS,
    NET,
    TAX_RATE,
    STAGES,
    TAX,
    Stage,
    reconcile_untaxed,
    reconciled_matches,
    with_tolerance_flags,
)
from cotejo.plans.layout import LINE_ID
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import scan_clean_updates
from cotejo.steps.selecting import run_parameters


def _read_reconciled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciled_matches(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir)
    )


def _read_untaxed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_untaxed(typed_lines(spark, data_dir))


def _select_stage_comparison(df: DataFrame, stage: Stage) -> DataFrame:
    return df.select(*LINE_ID, stage.declared, stage.recomputed, stage.flag)


def numbers_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's seven numeric inputs, with nulls replaced by zero."""
    return typed_lines(spark, data_dir).select(
        *LINE_ID, *(zero_if_null(name).alias(name) for name in AMOUNT_INPUTS)
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each line's declared amounts to cents, with ties rounded away from zero."""
    rounded_cols = (
        round_to_cents(col(stage.declared)).alias(stage.declared) for stage in STAGES
    )
    return typed_lines(spark, data_dir).select(*LINE_ID, *rounded_cols)


def unrounded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's exact gross, discounted and tax amounts before rounding."""
    return _read_reconciled_matches(spark, data_dir).select(
        *LINE_ID,
        (zero_if_null("nov_dias_cobrados") * zero_if_null("nov_valor_prima_dia")).alias(
            "exact_gross"
        ),
        (col(GROSS.recomputed) + zero_if_null("nov_descuento")).alias(
            "exact_discounted"
        ),
        percent_of(col(DISCOUNTED.recomputed), TAX_RATE).alias("exact_tax"),
    )


def signs_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-adjusted values: effective tax rate, negated discount and absolute net difference."""
    return _read_reconciled_matches(spark, data_dir).select(
        *LINE_ID,
        effective_rate(TAX_RATE).alias("applied_rate"),
        (-zero_if_null("nov_descuento")).alias("reduction"),
        NET.gap().alias("net_gap"),
    )


def flags_at_strictest_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report row's four flags using the minimum tolerance across all requests."""
    min_tolerance = (
        run_parameters(spark, data_dir).agg(F.min("tolerance_used")).scalar()
    )
    df = _read_reconciled_matches(spark, data_dir).withColumn(
        "tolerance_used", coalesce(min_tolerance, lit(DEFAULT_TOLERANCE))
    )
    return with_tolerance_flags(df, col("tolerance_used")).select(
        *LINE_ID, "tolerance_used", *FLAG_COLUMNS
    )


def recompute_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's days billed, daily premium and recomputed gross amount."""
    return _read_untaxed_lines(spark, data_dir).select(
        *LINE_ID, "nov_dias_cobrados", "nov_valor_prima_dia", GROSS.recomputed
    )


def recompute_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's recomputed gross amount, discount and resulting discounted amount."""
    return _read_untaxed_lines(spark, data_dir).select(
        *LINE_ID, GROSS.recomputed, "nov_descuento", DISCOUNTED.recomputed
    )


def recompute_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's recomputed discounted amount, the update's tax rate and the resulting tax."""
    return _read_reconciled_matches(spark, data_dir).select(
        *LINE_ID, DISCOUNTED.recomputed, TAX_RATE, TAX.recomputed
    )


def recompute_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's recomputed discounted amount, tax and resulting net amount."""
    return _read_reconciled_matches(spark, data_dir).select(
        *LINE_ID, DISCOUNTED.recomputed, TAX.recomputed, NET.recomputed
    )


def reconcile_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's declared and recomputed gross amounts with a match flag."""
    return _select_stage_comparison(_read_untaxed_lines(spark, data_dir), GROSS)


def reconcile_discounted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's declared and recomputed discounted amounts with a match flag."""
    return _select_stage_comparison(_read_untaxed_lines(spark, data_dir), DISCOUNTED)


def reconcile_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's declared and recomputed tax with a match flag."""
    return _select_stage_comparison(_read_reconciled_matches(spark, data_dir), TAX)


def reconcile_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's declared and recomputed net amounts with a match flag."""
    return _select_stage_comparison(_read_reconciled_matches(spark, data_dir), NET)
