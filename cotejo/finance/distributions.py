"""Distributions of premiums, amounts and errors, used to detect outliers and to choose bounds and tolerances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cotejo.functions.cells import NUMBER
from cotejo.functions.money import TOTAL
from cotejo.operators.joins import lookup
from cotejo.operators.quantiles import histogram, quantiles
from cotejo.plans.amounts import AMOUNT_INPUTS, NET, reconcile_per_tax_rate
from cotejo.plans.layout import ADJUSTMENT_TYPES, LINE_ID, USER
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import scan_clean_updates
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import scan_staged_lines

PREMIUM = "nov_valor_prima_dia"
PEER_GROUP_COLUMNS = ("nov_grupo_etario", "anio")
MIN_PEER_GROUP_SIZE = 20
MAX_DEVIATIONS = 6

PERCENTILES = (1, 25, 50, 75, 95, 99)


def find_premium_outliers(lines: DataFrame) -> DataFrame:
    """Find premium outliers in each peer group using the median absolute deviation (MAD).

    Both medians are computed from histograms, since there are far fewer distinct premiums than lines.
    """
    priced_lines = lines.dropna(subset=list(PEER_GROUP_COLUMNS)).filter(
        col(PREMIUM) > 0
    )
    premiums = histogram(priced_lines, PEER_GROUP_COLUMNS, col(PREMIUM))
    medians = quantiles(premiums, PEER_GROUP_COLUMNS, [50]).filter(
        col("value_count") >= MIN_PEER_GROUP_SIZE
    )
    medians = materialize(
        medians.select(*PEER_GROUP_COLUMNS, col("value").alias("median_premium"))
    )

    keys = [*PEER_GROUP_COLUMNS, "median_premium"]
    deviation = F.abs(col("value") - col("median_premium")).cast(NUMBER)
    deviations = histogram(
        lookup(premiums, medians, PEER_GROUP_COLUMNS, "inner"),
        keys,
        deviation,
        col("weight"),
    )
    group_stats = materialize(
        quantiles(deviations, keys, [50]).select(
            *keys, col("value").alias("median_deviation")
        )
    )

    is_outlier = F.abs(col(PREMIUM) - col("median_premium")) > MAX_DEVIATIONS * col(
        "median_deviation"
    )
    outliers = lookup(priced_lines, group_stats, PEER_GROUP_COLUMNS, "inner").filter(
        is_outlier
    )
    return outliers.select(
        *LINE_ID, *PEER_GROUP_COLUMNS, PREMIUM, "median_premium", "median_deviation"
    )


def compute_amount_quantiles(
    lines: DataFrame, updates: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute quantiles of declared net amounts and net errors from materialized lines.

    Each error counts once per report row, using weights instead of duplicating rows.
    """
    type_col = col("nov_tipo")
    lines = lines.withColumn(
        "nov_tipo", when(type_col.isin(*ADJUSTMENT_TYPES), type_col).otherwise("OTHER")
    )
    declared = lines.select(
        lit("declared_net"), type_col, col(NET.declared).cast(TOTAL), lit(1)
    )
    mismatches = reconcile_per_tax_rate(lines, updates, like=lines).filter(
        ~col(NET.flag)
    )
    errors = mismatches.select(
        lit("net_error"), type_col, NET.gap().cast(TOTAL), "weight"
    )
    keys = ["measure_name", "nov_tipo"]
    amounts = declared.dropna().union(errors).toDF(*keys, "amount", "weight")
    amount_quantiles = quantiles(
        histogram(amounts, keys, col("amount"), col("weight")), keys, percentiles
    )
    return amount_quantiles.withColumnsRenamed(
        {"percent": "percent_point", "value": "estimate"}
    )


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positive daily premiums more than six median absolute deviations from their peer group's median.

    Peer groups are defined by age band and year. Groups of fewer than 20 lines are too small to be reliable
    and are skipped.
    """
    return find_premium_outliers(
        materialize_lines(
            scan_staged_lines(spark, data_dir), *LINE_ID, *PEER_GROUP_COLUMNS, PREMIUM
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quantiles of declared net amounts and net reconciliation errors per adjustment type.

    Despite its name, `estimate` is the exact quantile. Invalid adjustment types are grouped as OTHER.
    """
    lines = materialize_lines(
        scan_staged_lines(spark, data_dir), USER, "nov_tipo", *AMOUNT_INPUTS
    )
    return compute_amount_quantiles(lines, scan_clean_updates(spark, data_dir))
