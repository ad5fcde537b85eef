"""Sender-level audit checks: billing aging and Benford's law analysis."""

from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    regexp_substr,
    to_date,
    when,
)

from cotejo.functions.money import total
from cotejo.plans.lines import typed_lines
from cotejo.plans.loads import load_origins
from cotejo.sources.tables import scan_load_catalog

AGING_BUCKET_BOUNDS = (0, 30, 90, 180, 365)
MIN_BENFORD_LINES = 50


def _aging_bucket(days: Column) -> Column:
    buckets = (when(days <= bound, f"up to {bound}") for bound in AGING_BUCKET_BOUNDS)
    return coalesce(
        *buckets,
        when(days > AGING_BUCKET_BOUNDS[-1], f"over {AGING_BUCKET_BOUNDS[-1]}"),
        lit("unknown"),
    )


def compute_billing_aging(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Aggregate lines by sender and aging bucket, based on the days from period end to upload.

    Lines are pre-aggregated by load and day before the catalog join, so each load has at most one row per date.
    """
    age = datediff(to_date("fecha_carga"), "nov_fec_fin_periodo")
    return (
        lines.groupBy("load_id", "nov_fec_fin_periodo")
        .agg(count("*").alias("lines"), total("nov_valor_neto").alias("net"))
        .join(load_origins(loads), "load_id")
        .groupBy("remitente_id", _aging_bucket(age).alias("age_in_days"))
        .agg(
            F.sum("lines").alias("line_count"),
            total("net").alias("declared_net"),
            F.max(age).alias("oldest_days"),
        )
    )


def compare_leading_digits(lines: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare each sender's leading-digit distribution with Benford's law.

    The expected frequency of digit d is log10(1 + 1/d). Fabricated or capped amounts deviate from it.
    """
    digit = (
        regexp_substr(col("nov_valor_neto").cast("string"), lit("[1-9]"))
        .cast("int")
        .alias("digit")
    )
    digit_counts = (
        lines.select("load_id", digit).dropna().groupBy("load_id", "digit").count()
    )
    deviations = [
        F.sum(when(col("digit") == d, col("count")).otherwise(0)) / F.sum("count")
        - log10(1 + 1 / d)
        for d in range(1, 10)
    ]
    return (
        digit_counts.join(load_origins(loads), "load_id")
        .groupBy("remitente_id")
        .agg(
            F.sum("count").alias("line_count"),
            (sum(map(F.abs, deviations)) / 9).alias("mean_deviation"),
            array_position(array(deviations), greatest(*deviations))
            .cast("int")
            .alias("overused_digit"),
        )
        .filter(col("line_count") >= MIN_BENFORD_LINES)
    )


def billing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts and net amounts per sender, bucketed by days from adjustment period end to upload."""
    return compute_billing_aging(
        typed_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )


def leading_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading-digit deviation from Benford's law for each sender with at least 50 net amounts.

    `mean_deviation` is the mean absolute difference between observed and expected frequencies over the nine
    digits; sampling noise inflates it for low-volume senders.
    """
    return compare_leading_digits(
        typed_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )
