"""Build the audit report: every line with its verdict, recomputed amounts and member checks."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    format_string,
    isnotnull,
    lit,
    raise_error,
    when,
)

from cotejo.operators.extract import READABLE
from cotejo.operators.groups import explode_range
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.amounts import (
    DEFAULT_TOLERANCE,
    FLAG_COLUMNS,
    RECOMPUTED_COLUMNS,
    cast_report_amounts,
    reconcile,
)
from cotejo.plans.layout import FIELD_COLUMNS, LINE_COLUMNS, LINE_ID, USER, VERDICT
from cotejo.plans.lines import candidate_lines, typed_lines
from cotejo.plans.members import (
    IDENTITY_FLAG,
    MATCHED,
    TRUSTED_DOCUMENT,
    UPDATE_COLUMNS,
    MemberSources,
    scan_clean_updates,
    with_members,
)
from cotejo.plans.verdicts import (
    materialize_checked_lines,
    finalize_verdicts,
    with_verdict,
)
from cotejo.sources.scratch import ROW_ID, materialize, materialize_with_ids
from cotejo.sources.tables import scan_staged_lines

REPORT_COLUMNS = (
    *FIELD_COLUMNS,
    *LINE_ID,
    "anio",
    "mes",
    "cnt_duplicados",
    *RECOMPUTED_COLUMNS,
    *FLAG_COLUMNS,
    MATCHED,
    *UPDATE_COLUMNS,
    *TRUSTED_DOCUMENT,
    IDENTITY_FLAG,
    VERDICT,
)

_ASCENDING = ("anio", "mes", "tit_tipo_id", "tit_id", "linea")
ORDER_COLUMNS = (VERDICT, MATCHED, *_ASCENDING)


def report_order() -> list[Column]:
    """Return the sort order: accepted rows first, matched before unmatched, then month, policyholder and line."""
    return [desc(VERDICT), desc(MATCHED), *map(asc_nulls_last, _ASCENDING)]


def build_report_rows(
    lines: DataFrame, members: MemberSources, tolerance: Decimal = DEFAULT_TOLERANCE
) -> DataFrame:
    """Build unsorted report rows, including intermediate columns, from the materialized typed lines of complete loads.

    Duplicates are counted before the join with updates fans out the rows.
    """
    return reconcile(with_members(with_verdict(lines), members, like=lines), tolerance)


def sort_report_rows(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort report rows. The row ID is the last sort key, so large groups of duplicates still spread across tasks."""
    return cast_report_amounts(
        df.orderBy(*leading_columns, *report_order(), ROW_ID).select(*REPORT_COLUMNS)
    )


def audit_load(
    staged: DataFrame,
    members: MemberSources,
    load_id: int,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return the sorted report for one load. Raises an error if any line has an unreadable number or date."""
    message = format_string(
        "Line %s of load %s has an unreadable number or date", "linea", "load_id"
    )
    candidates = candidate_lines(staged.filter(col("load_id") == load_id), date_formats)
    checked = candidates.filter(
        when(col(READABLE), True).otherwise(raise_error(message))
    )
    lines = materialize_with_ids(checked.select(*LINE_COLUMNS))
    return sort_report_rows(
        build_report_rows(lines, members.billed_in(lines), tolerance)
    )


def number_report_rows(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Number the rows of each load's report. Lines are ranked once, weighted by how many report rows they produce."""
    update_counts = updates.groupBy(USER).agg(count("*").alias("update_count"))
    checked = materialize_checked_lines(lines, "linea", USER)
    with_counts = lookup(
        finalize_verdicts(checked), update_counts, [USER], like=checked
    ).withColumns(
        {
            MATCHED: isnotnull("update_count").cast("int"),
            "row_count": coalesce("update_count", lit(1)),
        }
    )
    weighted = materialize(with_counts.select("load_id", *ORDER_COLUMNS, "row_count"))
    ranked = (
        OrderedGroups(weighted, ["load_id"], report_order())
        .running_sum("last", col("row_count"))
        .rows()
    )
    positions = explode_range(
        ranked, "report_position", col("last") - col("row_count") + 1, col("last")
    )
    return positions.select("load_id", "report_position", *ORDER_COLUMNS)


def audit_report(
    spark: SparkSession,
    data_dir: str,
    load_id: int = 1,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Audit one load and return the sorted 43-column report with a verdict on every row.

    Each line produces one row per update for its user, or a single unmatched row. Failing lines are kept,
    and accepted rows come first. An unreadable line in the load fails the run; use `unreadable_cells` to list
    them all. `date_formats`, such as day/month/year, are accepted in addition to the year-first formats.
    """
    staged = scan_staged_lines(spark, data_dir)
    members = MemberSources.scan(spark, data_dir)
    return audit_load(staged, members, load_id, tolerance, date_formats)


def report_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of every load's report, numbered in report order for pagination.

    Positions start at 1 within each load and have no gaps.
    """
    return number_report_rows(
        typed_lines(spark, data_dir), scan_clean_updates(spark, data_dir)
    )
