"""Rollups by billing period: exact monetary totals and approximate distinct member counts from HLL sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    when,
)

from cotejo.functions import money
from cotejo.operators.joins import lookup
from cotejo.plans.amounts import TAX_RATE
from cotejo.plans.layout import USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import scan_clean_updates
from cotejo.plans.verdicts import (
    materialize_checked_lines,
    finalize_verdicts,
    is_ok,
    judged_lines,
)
from cotejo.sources.scratch import scratch_folder
from cotejo.sources.stored import TableLayout, StoredTable

# A sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

BY_YEAR = TableLayout(lambda _: col("anio"), "mes")


def _rollup_level(*level_names: str) -> Column:
    """Label a rollup row by its number of rolled-up columns. `level_names` is ordered from finest to coarsest."""
    return get(lit(list(level_names)), bit_count(grouping_id())).alias("total_level")


def compute_control_totals(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Roll up typed lines, counting each once regardless of how many updates it matches.

    A line's net is monotonic in the tax rate, so the user's minimum and maximum rates bound all its recomputed nets.
    """
    rate = money.effective_rate(TAX_RATE)
    rate_range = updates.groupBy(USER).agg(
        F.min(rate).alias("lowest_rate"), F.max(rate).alias("highest_rate")
    )
    gross = money.gross_amount("nov_dias_cobrados", "nov_valor_prima_dia")
    base = col("base")
    nets = {
        f"net_at_{bound}": money.net_amount(base, money.tax_amount(base, bound))
        for bound in rate_range.columns[1:]
    }
    measures = {
        "line_count": count("*"),
        "ok_lines": count_if(is_ok()),
        "declared_net": money.total("nov_valor_neto"),
        "accepted_net": money.total(when(is_ok(), col("nov_valor_neto"))),
        "recomputed_net_low": money.total(least(*nets), money.TOTAL_IN_CENTS),
        "recomputed_net_high": money.total(greatest(*nets), money.TOTAL_IN_CENTS),
    }
    keys = ["anio", "mes", "nov_tipo"]
    checked = materialize_checked_lines(
        lines,
        USER,
        "nov_dias_cobrados",
        "nov_valor_prima_dia",
        "nov_descuento",
        "nov_valor_neto",
    )
    return (
        lookup(finalize_verdicts(checked), rate_range, [USER], like=checked)
        .withColumn("base", money.discounted_amount(gross, "nov_descuento"))
        .withColumns(nets)
        .groupBy(keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .rollup(keys)
        .agg(
            _rollup_level("type", "month", "year", "all"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .filter(col("line_count") > 0)
        .select("total_level", *keys, *measures)
    )


def build_monthly_member_sketches(validated: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of billed and rejected users per billing month, mergeable across any months."""
    rejected_user = when(~is_ok(), col(USER))
    return (
        validated.filter(isnotnull("anio"))
        .groupBy("anio", "mes")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(USER, SKETCH_LOG_SIZE).alias("users"),
            hll_sketch_agg(rejected_user, SKETCH_LOG_SIZE).alias("rejected_users"),
        )
    )


def estimate_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per month, year and overall.

    Merges the output of `build_monthly_member_sketches`, so the lines are not rescanned.
    """
    estimates = {
        f"{name}_estimate": hll_sketch_estimate(hll_union_agg(name))
        for name in ("users", "rejected_users")
    }
    return (
        sketches.rollup("anio", "mes")
        .agg(
            _rollup_level("month", "year", "all"),
            F.sum("line_count").alias("line_count"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .filter(col("line_count") > 0)
        .select("total_level", "anio", "mes", "line_count", *estimates)
    )


def billing_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared, accepted and recomputed net by billing year, month and adjustment type, with subtotals.

    A line can match updates with different tax rates, so the recomputed total has a lower and an upper bound.
    `total_level` distinguishes subtotals from groups whose month or type is null.
    """
    return compute_control_totals(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir)
    )


def approx_distinct_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct billed and rejected users per month, year and overall, from stored monthly sketches."""
    sketch_table = StoredTable(
        spark, f"{out_dir or scratch_folder(spark)}/member_sketches", BY_YEAR
    )
    sketch_table.overwrite(
        build_monthly_member_sketches(
            judged_lines(typed_lines(spark, data_dir), "anio", "mes", USER)
        )
    )
    return estimate_members(sketch_table.read())
