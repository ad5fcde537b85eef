"""Dry run of safe automatic repairs, showing which lines would become valid and which would become duplicates."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lpad, translate, when

from cotejo.functions.cells import full_match
from cotejo.operators.joins import lookup
from cotejo.operators.rules import any_of
from cotejo.plans.layout import LINE_ID, USER, VERDICT
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import MemberSources
from cotejo.plans.verdicts import (
    DUPLICATE_KEY,
    finalize_verdicts,
    with_line_rule_failures,
    with_verdict,
)
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import scan_staged_lines


def _zero_pad(column: str, width: int) -> Column:
    is_paddable = full_match(col(column), f"[0-9]{{1,{width}}}")
    return when(is_paddable, lpad(column, width, "0")).otherwise(col(column))


def repaired_values() -> dict[str, Column]:
    """Return expressions that uppercase the type, zero-pad geo codes and fill missing ID fields from the roster."""
    return {
        "nov_tipo": translate("nov_tipo", ascii_lowercase, ascii_uppercase),
        "ser_dpto": _zero_pad("ser_dpto", 2),
        "ser_ciudad": _zero_pad("ser_ciudad", 3),
        "ben_tipo_id": coalesce("ben_tipo_id", "ben_tipo_id_base"),
        "ben_id": coalesce("ben_id", "ben_id_base"),
    }


def repair_and_revalidate(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Validate materialized lines, apply repairs and revalidate, rerunning duplicate detection."""
    repairs = repaired_values()
    is_changed = any_of(~value.eqNullSafe(col(name)) for name, value in repairs.items())
    validated = lookup(
        with_verdict(lines), roster, [USER], like=lines
    ).withColumnRenamed(VERDICT, "verdict_before")
    repaired = with_line_rule_failures(
        validated.withColumns(repairs | {"repaired": is_changed})
    )
    output_cols = [*LINE_ID, *repairs, "repaired", "verdict_before"]
    revalidated = finalize_verdicts(
        materialize(
            repaired.select(
                *dict.fromkeys([*output_cols, *DUPLICATE_KEY, "failed_rules"])
            )
        )
    )
    affected = revalidated.filter(
        col("repaired") | (col(VERDICT) != col("verdict_before"))
    )
    return affected.select(*output_cols, col(VERDICT).alias("verdict_after"))


def repairable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose values or verdict would change under safe repairs, with the verdict before and after.

    A line that was not itself `repaired` is included when another line's repair makes it a duplicate.
    """
    return repair_and_revalidate(
        materialize_lines(scan_staged_lines(spark, data_dir)),
        MemberSources.scan(spark, data_dir).roster(),
    )
