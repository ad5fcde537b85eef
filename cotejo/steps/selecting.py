"""Steps that resolve run parameters and select the staged rows for the audit and the roster."""

from pyspark.sql import DataFrame, SparkSession

from cotejo.jobs.requests import resolve_request_parameters
from cotejo.operators.joins import fan_out
from cotejo.plans.layout import STAGED_COLUMNS
from cotejo.plans.lines import candidate_cells, is_active_line
from cotejo.plans.loads import read_loads, roster_loads
from cotejo.sources.tables import read_table, scan_load_catalog, scan_staged_lines


def run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load and tolerances for each audit request, with defaults applied."""
    return resolve_request_parameters(read_table(spark, data_dir, "audit_requests"))


def select_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows for each audit request's load."""
    requests = run_parameters(spark, data_dir).select("request_id", "load_id")
    joined_df = fan_out(
        scan_staged_lines(spark, data_dir), requests, ["load_id"], "inner"
    )
    return joined_df.select("request_id", *STAGED_COLUMNS)


def filter_active_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that are still active."""
    return scan_staged_lines(spark, data_dir).filter(is_active_line())


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active staged rows to audit, excluding headers and rows without a user-code cell."""
    return candidate_cells(scan_staged_lines(spark, data_dir)).select(*STAGED_COLUMNS)


def filter_baseline_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active roster loads."""
    return roster_loads(scan_load_catalog(spark, data_dir))


def join_lines_to_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows of the active roster loads, regardless of row status."""
    return read_loads(
        scan_staged_lines(spark, data_dir),
        filter_baseline_loads(spark, data_dir),
        lambda df: df,
    )
