"""Data quality metrics per load and per sender, used to decide whether to accept an upload."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    to_date,
    trunc,
    try_divide,
    year,
)

from cotejo.functions.calendar import month_index
from cotejo.operators.extract import READABLE
from cotejo.plans.evidence import line_evidence
from cotejo.plans.layout import LINE_COLUMNS, VERDICT
from cotejo.plans.lines import candidate_lines, is_active_line, typed_lines
from cotejo.plans.loads import load_origins
from cotejo.plans.members import MemberSources
from cotejo.plans.verdicts import is_ok, judged_lines, with_verdict
from cotejo.sources.scratch import materialize_with_ids
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

PRIOR_MONTHS = 6


def score_loads(staged_lines: DataFrame, members: MemberSources) -> DataFrame:
    """Compute quality metrics per load, using one payload parse and one column-pruned scan of the statuses."""
    candidates = materialize_with_ids(
        candidate_lines(staged_lines).select(*LINE_COLUMNS, READABLE)
    )
    evidence = line_evidence(
        with_verdict(candidates.filter(READABLE)),
        members,
        "load_id",
        VERDICT,
        like=candidates,
    )
    check_counts = evidence.groupBy("load_id").agg(
        count_if(is_ok()).alias("ok_lines"),
        count_if(~is_ok()).alias("no_ok_lines"),
        count_if(col("update_count") == 0).alias("unmatched_lines"),
        count_if(~col("amounts_ok")).alias("amount_mismatch_lines"),
        count_if(~col("identity_ok")).alias("identity_mismatch_lines"),
    )
    unreadable_counts = (
        candidates.filter(~col(READABLE))
        .groupBy("load_id")
        .agg(count("*").alias("unreadable_lines"))
    )
    row_counts = (
        staged_lines.filter(isnotnull("load_id"))
        .groupBy("load_id")
        .agg(
            count("*").alias("staged_rows"),
            count_if(~is_active_line()).alias("withdrawn_rows"),
        )
    )
    validated_count = col("ok_lines") + col("no_ok_lines")
    skipped_count = (
        col("staged_rows")
        - col("withdrawn_rows")
        - col("unreadable_lines")
        - validated_count
    )
    metrics = (
        row_counts.join(unreadable_counts, "load_id", "left")
        .join(check_counts, "load_id", "left")
        .fillna(0)
    )
    return metrics.select(
        *row_counts.columns,
        skipped_count.alias("skipped_rows"),
        "unreadable_lines",
        *check_counts.columns[1:],
        try_divide("ok_lines", validated_count).alias("ok_share"),
    )


def sender_trends(
    lines: DataFrame, loads: DataFrame, prior_months: int = PRIOR_MONTHS
) -> DataFrame:
    """Compute rejection rates per sender and upload month.

    Lines are aggregated per load before joining the catalog; each window partition has one row per month.
    """
    per_load = judged_lines(lines, "load_id").groupBy("load_id")
    per_load = per_load.agg(
        count("*").alias("lines"), count_if(~is_ok()).alias("failing")
    )
    monthly_counts = (
        per_load.join(load_origins(loads), "load_id")
        .groupBy(
            "remitente_id", trunc(to_date("fecha_carga"), "month").alias("upload_month")
        )
        .agg(
            count("*").alias("load_count"),
            F.sum("lines").alias("line_count"),
            F.sum("failing").alias("no_ok_lines"),
        )
    )
    month = month_index(year("upload_month"), F.month("upload_month"))
    trailing_window = (
        Window.partitionBy("remitente_id")
        .orderBy(month)
        .rangeBetween(-prior_months, -1)
    )
    return monthly_counts.select(
        "*",
        (col("no_ok_lines") / col("line_count")).alias("fail_rate"),
        (
            F.sum("no_ok_lines").over(trailing_window)
            / F.sum("line_count").over(trailing_window)
        ).alias("prior_fail_rate"),
    )


def load_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's staged row counts by outcome and failed line counts by check.

    Every staged row is withdrawn, skipped (headers, roster lines, etc.), unreadable, OK or NO OK. A
    line counts as an amount or identity mismatch only if none of its report rows passes that check.
    """
    return score_loads(
        scan_staged_lines(spark, data_dir), MemberSources.scan(spark, data_dir)
    )


def sender_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's rejection rate per upload month and its pooled rate over the previous six months."""
    return sender_trends(
        typed_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )
