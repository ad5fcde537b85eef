"""Line validation steps: duplicate counts, failing lines per rule, verdicts and report ordering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, substring_index, when

from cotejo.functions.cells import full_match
from cotejo.plans.layout import (
    ADJUSTMENT_TYPES,
    BILLING_PERIOD,
    BUSINESS_KEY,
    LINE_ID,
    PERIOD,
    PLACE_FORMATS,
    VERDICT,
)
from cotejo.plans.lines import materialize_lines, typed_lines
from cotejo.plans.members import MemberSources
from cotejo.plans.report import build_report_rows, sort_report_rows
from cotejo.plans.verdicts import (
    DUPLICATE_KEY,
    DUPLICATE_RULE,
    is_ok,
    judged_lines,
    line_rules,
    line_verdicts,
)
from cotejo.sources.tables import scan_staged_lines


def _lines_failing_rule(
    spark: SparkSession, data_dir: str, rule_code: str, *columns: str
) -> DataFrame:
    return (
        typed_lines(spark, data_dir)
        .filter(line_rules()[rule_code])
        .select(*LINE_ID, *columns)
    )


def _line_counts(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    return (
        typed_lines(spark, data_dir)
        .groupBy(*group_cols)
        .agg(count("*").alias("line_count"))
    )


def count_by_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per load and business key, including incomplete keys."""
    return _line_counts(spark, data_dir, *DUPLICATE_KEY)


def attach_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's business key and duplicate count: 1 if unique, 0 if the key is incomplete."""
    return judged_lines(typed_lines(spark, data_dir), *LINE_ID, *BUSINESS_KEY).drop(
        "failed_rules", VERDICT
    )


def bare_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the raw predicates behind the range and date-order rules. Null inputs yield null."""
    return typed_lines(spark, data_dir).select(
        *LINE_ID,
        (col("nov_dias_cobrados") < 0).alias("days_negative"),
        (col("nov_valor_prima_dia") <= 0).alias("premium_not_positive"),
        (datediff(*PERIOD) > 0).alias("period_swapped"),
        (datediff(*BILLING_PERIOD) > 0).alias("billing_swapped"),
    )


def types_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per adjustment type and flag disallowed types. The flag is null for a missing type."""
    return _line_counts(spark, data_dir, "nov_tipo").withColumn(
        "unlisted", ~col("nov_tipo").isin(*ADJUSTMENT_TYPES)
    )


def place_codes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per pair of location codes and flag malformed codes. The flag is null for a missing code."""
    malformed_flags = {
        f"{name}_malformed": ~full_match(col(name), pattern)
        for name, pattern in PLACE_FORMATS.items()
    }
    return _line_counts(spark, data_dir, *PLACE_FORMATS).withColumns(malformed_flags)


def rule_holder_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing the policyholder's document type or number."""
    return _lines_failing_rule(spark, data_dir, "R01", "tit_tipo_id", "tit_id")


def rule_beneficiary_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing the beneficiary's document type or number, even if another source has it."""
    return _lines_failing_rule(spark, data_dir, "R02", "ben_tipo_id", "ben_id")


def rule_category_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing the age band or the adjustment type."""
    return _lines_failing_rule(spark, data_dir, "R03", "nov_grupo_etario", "nov_tipo")


def rule_days_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose days billed are missing or negative. Zero and fractional values are valid."""
    return _lines_failing_rule(spark, data_dir, "R04", "nov_dias_cobrados")


def rule_premium_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose daily premium is missing, zero or negative."""
    return _lines_failing_rule(spark, data_dir, "R05", "nov_valor_prima_dia")


def rule_period_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing the start or end date of the adjustment period."""
    return _lines_failing_rule(spark, data_dir, "R06", *PERIOD)


def rule_billing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines missing the start or end date of the billing period."""
    return _lines_failing_rule(spark, data_dir, "R07", *BILLING_PERIOD)


def rule_period_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose adjustment period starts after it ends."""
    return _lines_failing_rule(spark, data_dir, "R08", *PERIOD)


def rule_billing_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose billing period starts after it ends."""
    return _lines_failing_rule(spark, data_dir, "R09", *BILLING_PERIOD)


def rule_type_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose adjustment type is not one of the billable types."""
    return _lines_failing_rule(spark, data_dir, "R10", "nov_tipo")


def rule_geo_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose department code is not two digits or whose city code is not three digits."""
    return _lines_failing_rule(spark, data_dir, "R11", "ser_dpto", "ser_ciudad")


def rule_not_duplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a duplicate business key within their load, including the first occurrence."""
    validated_df = judged_lines(typed_lines(spark, data_dir), *LINE_ID, *BUSINESS_KEY)
    return validated_df.filter(col("failed_rules").contains(DUPLICATE_RULE)).drop(
        "failed_rules", VERDICT
    )


def deciding_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's first failed rule, which is enough to reject it, or null if the line is accepted."""
    first_failed_rule = when(~is_ok(), substring_index("failed_rules", ",", 1))
    return line_verdicts(spark, data_dir).select(
        *LINE_ID, first_failed_rule.alias("deciding_rule")
    )


def validation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's ID and validation verdict."""
    return line_verdicts(spark, data_dir).select(*LINE_ID, VERDICT)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all report rows sorted by load and then in report order, excluding unparseable lines."""
    report_df = build_report_rows(
        materialize_lines(scan_staged_lines(spark, data_dir)),
        MemberSources.scan(spark, data_dir),
    )
    return sort_report_rows(report_df, "load_id")
