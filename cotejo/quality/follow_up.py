"""Track whether rejections are upheld in manual review and whether senders correct them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    max_by,
    split,
    when,
)

from cotejo.functions.money import total
from cotejo.plans.layout import BUSINESS_KEY, LINE_ID, OK
from cotejo.plans.lines import typed_lines_of_active_loads
from cotejo.plans.verdicts import DUPLICATE_KEY, is_ok, judged_lines, line_verdicts
from cotejo.sources.tables import read_table


def agreement_per_rule(verdicts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count review decisions under each rule the reviewed line fails, or under `OK` if it fails none.

    Reviews of a line number shared by several lines are ambiguous and are excluded,
    as are reviews whose `rechazada` flag is neither 0 nor 1.
    """
    line_counts = verdicts.groupBy(*LINE_ID).agg(
        count("*").alias("lines"), F.min("failed_rules").alias("failed_rules")
    )
    decisions = reviews.filter(col("rechazada").isin(0, 1)).groupBy(*LINE_ID)
    decisions = decisions.agg(
        count("*").alias("decisions"), F.sum("rechazada").alias("rejections")
    )
    rule_codes = split(
        when(col("failed_rules") == "", OK).otherwise(col("failed_rules")), ","
    )
    return (
        line_counts.filter(col("lines") == 1)
        .join(decisions, list(LINE_ID))
        .withColumn("rule_code", explode(rule_codes))
        .groupBy("rule_code")
        .agg(
            F.sum("decisions").alias("decisions"),
            F.sum("rejections").alias("rejections"),
        )
        .withColumn("rejected_share", col("rejections") / col("decisions"))
    )


def unresolved_rejections(verdicts: DataFrame) -> DataFrame:
    """Return the business keys whose latest submission was rejected, ignoring keys that contain nulls.

    Lines with the same key in a load share a verdict, so the key's latest load determines its status.
    """
    return (
        verdicts.dropna(subset=list(BUSINESS_KEY))
        .groupBy(*DUPLICATE_KEY)
        .agg(
            bool_and(is_ok()).alias("accepted"),
            count("*").alias("lines"),
            total("nov_valor_neto").alias("net"),
        )
        .groupBy(*BUSINESS_KEY)
        .agg(
            F.max("load_id").alias("last_load_id"),
            F.max(when(col("accepted"), col("load_id"))).alias("accepted_load_id"),
            count_if(~col("accepted")).alias("rejected_loads"),
            max_by("lines", "load_id").alias("open_lines"),
            max_by("net", "load_id").alias("open_net"),
        )
        .filter(~col("last_load_id").eqNullSafe(col("accepted_load_id")))
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the manual review rejection rate per rule and for accepted lines, to identify overly strict rules."""
    return agreement_per_rule(
        line_verdicts(spark, data_dir), read_table(spark, data_dir, "line_reviews")
    )


def rejection_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys whose latest submission in an active load is rejected, with their outstanding net amount.

    `accepted_load_id` is the latest load in which the key was accepted, or null if it never was.
    """
    lines = typed_lines_of_active_loads(spark, data_dir)
    return unresolved_rejections(judged_lines(lines, *DUPLICATE_KEY, "nov_valor_neto"))
