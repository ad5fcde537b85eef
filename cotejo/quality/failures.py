"""Rule failure statistics: counts per rule, co-occurrence and the most affected policyholders."""

from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    explode,
    lit,
    substring_index,
    when,
)

from cotejo.functions.money import total
from cotejo.plans.lines import typed_lines
from cotejo.plans.verdicts import RULE_CODES, is_ok, judged_lines
from cotejo.sources.scratch import materialize

HOLDER = ("tit_tipo_id", "tit_id")
MIN_HOLDER_SHARE = Decimal("0.004")


def _count_lines_where(condition: Column) -> Column:
    return F.sum(when(condition, col("lines")).otherwise(0))


def summarize_failures(verdicts: DataFrame) -> DataFrame:
    """Summarize failures per load and rule, pre-aggregating by `failed_rules` before exploding the twelve rule codes."""
    failed_rules = col("failed_rules")
    rule_code = col("rule_code")
    return (
        verdicts.groupBy("load_id", "failed_rules")
        .agg(count("*").alias("lines"), total("nov_valor_neto").alias("net"))
        .withColumn("rule_code", explode(lit(list(RULE_CODES))))
        .groupBy("load_id", "rule_code")
        .agg(
            _count_lines_where(failed_rules.contains(rule_code)).alias("failing_lines"),
            _count_lines_where(failed_rules.startswith(rule_code)).alias(
                "first_failing_lines"
            ),
            _count_lines_where(failed_rules == rule_code).alias("only_failing_lines"),
            total(when(failed_rules.contains(rule_code), col("net"))).alias(
                "declared_net"
            ),
        )
    )


def cooccurring_failures(verdicts: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for each pair of rules that fail together.

    Lines are pre-aggregated by `failed_rules`, so at most 4,096 rows are exploded into rule pairs.
    """
    rule_pairs = lit([",".join(pair) for pair in combinations(RULE_CODES, 2)])
    rule_a = substring_index("pair", ",", 1)
    rule_b = substring_index("pair", ",", -1)
    fails_a = contains("failed_rules", rule_a)
    fails_b = contains("failed_rules", rule_b)
    counts = (
        verdicts.groupBy("failed_rules")
        .agg(count("*").alias("lines"))
        .withColumn("pair", explode(rule_pairs))
        .groupBy(rule_a.alias("rule_a"), rule_b.alias("rule_b"))
        .agg(
            _count_lines_where(fails_a).alias("lines_a"),
            _count_lines_where(fails_b).alias("lines_b"),
            _count_lines_where(fails_a & fails_b).alias("lines_both"),
            F.sum("lines").cast("double").alias("all_lines"),
        )
    )
    lift = (
        col("lines_both")
        * col("all_lines")
        / (col("lines_a").cast("double") * col("lines_b"))
    )
    return (
        counts.filter(col("lines_both") > 0).withColumn("lift", lift).drop("all_lines")
    )


def top_failing_holders(
    verdicts: DataFrame, min_share: Decimal = MIN_HOLDER_SHARE
) -> DataFrame:
    """Return the policyholders that account for at least `min_share` of rejected lines with a non-null policyholder.

    Counts are exact: partial aggregation already reduces a hot key to one row per task.
    """
    rejected = verdicts.filter(~is_ok()).select(*HOLDER).dropna()
    counts = materialize(
        rejected.groupBy(*HOLDER).agg(count("*").alias("lines_estimate"))
    )
    with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("lines_estimate")).scalar()
    )
    return with_total.filter(col("lines_estimate") >= col("total_lines") * min_share)


def rule_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per load and rule, the failing lines, the lines failing only that rule and the net amount affected.

    `first_failing_lines` counts each rejected line under its lowest rule code, so it sums to the total rejections.
    """
    return summarize_failures(
        judged_lines(typed_lines(spark, data_dir), "load_id", "nov_valor_neto")
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of rules that fail on the same lines. A high lift suggests a shared root cause.

    Lift is the ratio of observed joint failures to those expected if the rules were independent.
    """
    return cooccurring_failures(judged_lines(typed_lines(spark, data_dir)))


def frequent_failing_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policyholders that each account for at least 0.4% of all rejected lines."""
    return top_failing_holders(judged_lines(typed_lines(spark, data_dir), *HOLDER))
