"""Find users with conflicting or missing data across billing lines, updates and the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from cotejo.functions.money import effective_rate, total
from cotejo.operators.rules import required
from cotejo.plans.amounts import TAX_RATE
from cotejo.plans.layout import USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import UPDATE_DOCUMENT, MemberSources, scan_clean_updates

# Fields expected to be constant for a user within a billing year.
STABLE_FIELDS = ("tit_id", "ben_id", "nov_grupo_etario", "ser_dpto")


def find_repeated_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return users with multiple updates, aggregating updates and lines per user before joining them."""
    complete_document = when(~required(*UPDATE_DOCUMENT), struct(*UPDATE_DOCUMENT))
    update_stats = updates.groupBy(USER).agg(
        count("*").alias("update_count"),
        count_distinct(effective_rate(TAX_RATE)).alias("rate_count"),
        count_distinct(complete_document).alias("document_count"),
    )
    return (
        update_stats.filter(col("update_count") > 1)
        .join(lines.groupBy(USER).agg(count("*").alias("line_count")), USER, "left")
        .fillna({"line_count": 0})
        .withColumn("extra_report_rows", col("line_count") * (col("update_count") - 1))
    )


def compute_user_coverage(lines: DataFrame, members: MemberSources) -> DataFrame:
    """Return one coverage row per user code found in any source.

    The three sources are unioned and aggregated, which takes one shuffle and avoids join fan-out.
    """
    source_records = (
        lines.select(USER, lit("line").alias("source"), "nov_valor_neto")
        .unionByName(
            members.updates.select(USER, lit("update").alias("source")),
            allowMissingColumns=True,
        )
        .unionByName(
            members.roster_lines.select(USER, lit("roster").alias("source")),
            allowMissingColumns=True,
        )
    )
    source = col("source")
    has_updates = col("update_count") > 0
    in_roster = col("in_roster")
    coverage = (
        when(col("line_count") == 0, "not_billed")
        .when(has_updates & in_roster, "both")
        .when(has_updates, "updates_only")
        .when(in_roster, "roster_only")
        .otherwise("unknown")
    )
    return (
        source_records.filter(isnotnull(USER))
        .groupBy(USER)
        .agg(
            count_if(source == "line").alias("line_count"),
            count_if(source == "update").alias("update_count"),
            bool_or(source == "roster").alias("in_roster"),
            total("nov_valor_neto").alias("declared_net"),
        )
        .withColumn("coverage", coverage)
    )


def find_conflicting_values(
    lines: DataFrame, fields: tuple[str, ...] = STABLE_FIELDS
) -> DataFrame:
    """Return one row per user, billing year and field with multiple distinct non-null values."""
    most_frequent = F.min(struct((-col("count")).alias("rarity"), "value"))
    return (
        lines.unpivot([USER, "anio"], list(fields), "field_name", "value")
        .dropna()
        .groupBy(USER, "anio", "field_name", "value")
        .count()
        .groupBy(USER, "anio", "field_name")
        .agg(
            count("*").alias("value_count"),
            most_frequent["value"].alias("majority_value"),
            F.max("count").alias("majority_lines"),
            (F.sum("count") - F.max("count")).alias("other_lines"),
        )
        .filter(col("value_count") > 1)
    )


def update_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with multiple updates, which fan out report rows and may conflict on tax rate or document.

    `extra_report_rows` is the user's report row count minus their line count.
    """
    return find_repeated_updates(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir)
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each user code, flagging users who are billed but unknown, or never billed."""
    return compute_user_coverage(
        typed_lines(spark, data_dir), MemberSources.scan(spark, data_dir)
    )


def member_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose lines conflict on policyholder, document, age band or department within a billing year.

    `majority_value` is the most frequent value, with ties broken by the smallest value.
    """
    return find_conflicting_values(typed_lines(spark, data_dir))
