"""Recompute each line's four amounts and reconcile them with the declared amounts."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from cotejo.functions import money
from cotejo.operators.extract import Kind
from cotejo.operators.joins import fan_out
from cotejo.operators.rules import all_of
from cotejo.plans.layout import LINE_ID, USER, columns_of
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import scan_clean_updates, with_updates
from cotejo.sources.scratch import materialize

DEFAULT_TOLERANCE = money.CENT
TAX_RATE = "mv_iva_pct"


class Stage(NamedTuple):
    """A calculation step and the column names of its declared amount, recomputed amount and tolerance flag."""

    name: str
    declared: str
    recomputed: str
    flag: str

    def gap(self) -> Column:
        return money.gap(self.declared, col(self.recomputed))


# Each flag's numeric suffix is the column position of its declared amount in the uploaded file.
GROSS = Stage(
    "gross", "nov_valor_prorrateo", "calc_nov_valor_prorrateo", "aud_arch_ok_9"
)
DISCOUNTED = Stage(
    "discounted", "nov_valor_con_dcto", "calc_nov_valor_con_dcto", "aud_arch_ok_11"
)
TAX = Stage("tax", "nov_iva", "calc_nov_iva", "aud_arch_ok_12")
NET = Stage("net", "nov_valor_neto", "calc_nov_valor_neto", "aud_arch_ok_13")
STAGES = (GROSS, DISCOUNTED, TAX, NET)

AMOUNT_INPUTS = tuple(columns_of(Kind.NUMBER))
RECOMPUTED_COLUMNS = tuple(stage.recomputed for stage in STAGES)
FLAG_COLUMNS = tuple(stage.flag for stage in STAGES)
RECONCILED_COLUMNS = (TAX_RATE, *RECOMPUTED_COLUMNS, *FLAG_COLUMNS)


def with_recomputed_amounts(df: DataFrame) -> DataFrame:
    """Add the four recomputed amounts at the row's tax rate. Each uses the rounded result of the previous step."""
    gross, discounted, tax = (
        col(stage.recomputed) for stage in (GROSS, DISCOUNTED, TAX)
    )
    return (
        df.withColumn(
            GROSS.recomputed,
            money.gross_amount("nov_dias_cobrados", "nov_valor_prima_dia"),
        )
        .withColumn(
            DISCOUNTED.recomputed, money.discounted_amount(gross, "nov_descuento")
        )
        .withColumn(TAX.recomputed, money.tax_amount(discounted, TAX_RATE))
        .withColumn(NET.recomputed, money.net_amount(discounted, tax))
    )


def with_tolerance_flags(
    df: DataFrame, tolerance: Column | Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Add flags for whether each declared amount is within `tolerance` of the recomputed amount."""
    flags = {
        stage.flag: money.within_tolerance(
            stage.declared, col(stage.recomputed), tolerance
        )
        for stage in STAGES
    }
    return df.withColumns(flags)


def reconcile(
    df: DataFrame, tolerance: Column | Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    return with_tolerance_flags(with_recomputed_amounts(df), tolerance)


def reconcile_untaxed(lines: DataFrame) -> DataFrame:
    """Reconcile with a null tax rate, as if the user had no update. Gross and discounted amounts are unaffected."""
    return reconcile(lines.withColumn(TAX_RATE, lit(None).cast("decimal(7,4)")))


def cast_report_amounts(df: DataFrame) -> DataFrame:
    """Cast recomputed amounts to the report's money type. Flags, sums and stored tables use full precision."""
    return df.withColumns(
        {name: money.to_reported_money(col(name)) for name in RECOMPUTED_COLUMNS}
    )


def is_reconciled() -> Column:
    return all_of(col(flag) for flag in FLAG_COLUMNS)


def user_tax_rates(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Materialize each user's distinct effective tax rates, with the `update_count` for each rate.

    Amounts depend only on an update's rate, and there are usually few distinct rates. Summaries join this
    table instead of the updates to avoid a row explosion for users with many lines and many updates.
    """
    rate = money.effective_rate(TAX_RATE).alias(TAX_RATE)
    return materialize(
        updates.groupBy(USER, rate).agg(count("*").alias("update_count"), *extra_aggs)
    )


def reconcile_per_tax_rate(
    lines: DataFrame, updates: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Reconcile lines at each of their user's tax rates. `weight` is the number of report rows each row represents."""
    lines_with_rates = fan_out(
        lines, user_tax_rates(updates), [USER], like=like, store=like is None
    )
    return reconcile(
        lines_with_rates.withColumn("weight", coalesce("update_count", lit(1)))
    )


def reconciled_matches(
    lines: DataFrame, updates: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return one row per typed line and matching update, with declared amounts, recomputed amounts and flags."""
    return reconcile(
        with_updates(
            lines.select(*LINE_ID, USER, *AMOUNT_INPUTS), updates.select(USER, TAX_RATE)
        ),
        tolerance,
    )


def amount_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the recomputed gross, discounted, tax and net amounts per line and update, with tolerance flags."""
    reconciled = reconciled_matches(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir), tolerance
    )
    return reconciled.select(*LINE_ID, USER, *RECONCILED_COLUMNS)
