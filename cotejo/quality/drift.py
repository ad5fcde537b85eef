"""Detect changes in uploads that validation rules miss: schema drift and distribution drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    when,
)

from cotejo.functions.calendar import month_index
from cotejo.operators.extract import with_entries
from cotejo.operators.joins import lookup
from cotejo.plans.layout import ADJUSTMENT_FIELDS, ROSTER_FIELDS
from cotejo.plans.lines import typed_lines
from cotejo.plans.loads import is_roster_file, load_ids
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

MIX_FIELDS = ("nov_tipo", "nov_grupo_etario", "ben_tipo_id", "ser_dpto")
SMOOTHING = 0.5
FLOAT_TOLERANCE = 1e-14


def find_payload_key_drift(staged: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare the top-level keys in each load's payloads with those expected for its file type.

    Most objects in a load share the same key list, so the lists are aggregated before they are exploded.
    """
    key_lists = materialize(
        with_entries(staged.filter(isnotnull("load_id")), "valor", "entries")
        .filter(isnotnull("entries"))
        .groupBy("load_id", col("entries.key").alias("keys"))
        .agg(count("*").alias("objects"))
    )
    rosters = load_ids(loads.filter(is_roster_file())).withColumn(
        "is_roster", lit(True)
    )
    load_totals = key_lists.groupBy("load_id").agg(
        F.sum("objects").alias("object_rows")
    )
    roster_keys, adjustment_keys = (
        [field.key for field in fields] for fields in (ROSTER_FIELDS, ADJUSTMENT_FIELDS)
    )
    expected_keys = when(col("is_roster"), lit(roster_keys)).otherwise(
        lit(adjustment_keys)
    )
    key = col("json_key")
    rows_with_key = col("rows_with_key")
    key_counts = (
        lookup(key_lists, load_totals.join(rosters, "load_id", "left"), ["load_id"])
        .withColumn("json_key", explode(array_union("keys", expected_keys)))
        .groupBy(
            "load_id",
            "json_key",
            "object_rows",
            array_contains(expected_keys, key).alias("is_expected"),
        )
        .agg(
            F.sum(when(array_contains("keys", key), col("objects")).otherwise(0)).alias(
                "rows_with_key"
            )
        )
    )
    finding = (
        when(~col("is_expected"), "unexpected")
        .when(rows_with_key == 0, "missing")
        .when(rows_with_key < col("object_rows"), "partial")
    )
    findings = key_counts.select(
        "load_id", "json_key", finding.alias("finding"), "rows_with_key", "object_rows"
    )
    return findings.filter(isnotnull("finding"))


def mix_drift(lines: DataFrame, fields: tuple[str, ...] = MIX_FIELDS) -> DataFrame:
    """Compute the population stability index (PSI) of each field between consecutive billing months.

    For smoothed counts a and b with totals A and B, PSI = sum(a * ln(a/b)) / A - sum(b * ln(a/b)) / B,
    since each month's proportions sum to one. This form avoids a join with the totals.
    """
    month = month_index(col("anio"), col("mes")).alias("month")
    unpivoted = lines.filter(isnotnull("anio")).unpivot(
        [month], list(fields), "field_name", "category"
    )
    paired_counts = (
        unpivoted.groupBy("month", "field_name", "category")
        .count()
        .withColumn("age", explode(lit([0, 1])))
        .groupBy((col("month") + col("age")).alias("month"), "field_name", "category")
        .agg(
            F.sum(col("count") * (1 - col("age"))).alias("now"),
            F.sum(col("count") * col("age")).alias("prior"),
        )
    )
    current = col("now") + SMOOTHING
    prior = col("prior") + SMOOTHING
    log_ratio = log(current / prior)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        prior * log_ratio
    ) / F.sum(prior)
    return (
        paired_counts.groupBy(
            floor(col("month") / 12).cast("int").alias("anio"),
            (col("month") % 12 + 1).alias("mes"),
            "field_name",
        )
        .agg(
            F.sum("now").alias("line_count"),
            F.sum("prior").alias("prior_line_count"),
            count("*").alias("category_count"),
            when(psi > FLOAT_TOLERANCE, psi).otherwise(0.0).alias("psi"),
        )
        .filter((col("line_count") > 0) & (col("prior_line_count") > 0))
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, partially missing and unexpected JSON keys per load, which the audit silently ignores."""
    return find_payload_key_drift(
        scan_staged_lines(spark, data_dir), scan_load_catalog(spark, data_dir)
    )


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in adjustment type, age band, document type and department between billing months.

    `psi` is the population stability index: 0 means no drift, and values above 0.1 conventionally warrant review.
    """
    return mix_drift(typed_lines(spark, data_dir))
