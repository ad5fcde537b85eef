"""Process a table of audit requests, each with its own load and tolerance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from cotejo.operators.joins import fan_out, lookup
from cotejo.plans.amounts import DEFAULT_TOLERANCE, is_reconciled, with_tolerance_flags
from cotejo.plans.lines import readable, materialize_candidates, select_unreadable
from cotejo.plans.loads import load_ids
from cotejo.plans.members import MemberSources
from cotejo.plans.report import REPORT_COLUMNS, build_report_rows
from cotejo.plans.verdicts import is_ok
from cotejo.sources.scratch import materialize, scratch_folder
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import read_table, scan_staged_lines


def resolve_request_parameters(requests: DataFrame) -> DataFrame:
    """Fill missing request tolerances with defaults. The audit itself does not use the day tolerance."""
    return requests.select(
        "request_id",
        col("p_load_id").alias("load_id"),
        coalesce("tol_montos", lit(DEFAULT_TOLERANCE)).alias("tolerance_used"),
        coalesce("tol_dias", lit(0)).alias("day_tolerance"),
    )


def request_reports(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the table of per-request reports. Use `read_where(request_id=...)` to read one report."""
    return StoredTable(spark, f"{out_dir}/request_reports", by_id_range("request_id"))


def process_requests(
    requests: DataFrame, staged: DataFrame, members: MemberSources, reports: StoredTable
) -> DataFrame:
    """Store a report for each request and return the outcomes.

    Each load is audited once, even if several requests reference it. Only the four tolerance flags are set per request.
    """
    request_params = resolve_request_parameters(requests)
    candidates = materialize_candidates(staged, load_ids(request_params))
    failed_loads = load_ids(select_unreadable(candidates)).withColumn(
        "failed", lit(True)
    )
    request_params = materialize(
        lookup(request_params, failed_loads, ["load_id"]).fillna({"failed": False})
    )

    eligible_requests = request_params.filter(~col("failed")).select(
        "load_id", "request_id", "tolerance_used"
    )
    report_rows = fan_out(
        build_report_rows(readable(candidates), members),
        eligible_requests,
        ["load_id"],
        "inner",
        like=candidates,
    )
    report_rows = with_tolerance_flags(report_rows, col("tolerance_used")).select(
        "request_id", *REPORT_COLUMNS
    )
    request_ids = request_params.select("request_id")
    reports.replace(request_ids, report_rows)
    return _build_outcomes(request_params, reports.read_around(request_ids))


def _build_outcomes(request_params: DataFrame, report_rows: DataFrame) -> DataFrame:
    count_exprs = {
        "report_rows": count("*"),
        "ok_rows": count_if(is_ok()),
        "reconciled_rows": count_if(is_reconciled()),
    }
    row_counts = report_rows.groupBy("request_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    outcome = (
        when(col("failed"), "failed")
        .when(isnull("report_rows"), "empty")
        .otherwise("done")
    )
    return request_params.join(row_counts, "request_id", "left").select(
        "request_id",
        col("load_id").alias("p_load_id"),
        "tolerance_used",
        outcome.alias("outcome"),
        *(
            when(~col("failed"), coalesce(name, lit(0))).alias(name)
            for name in count_exprs
        ),
    )


def audit_requested_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process all audit requests in one run. An unreadable line fails only the requests for its load.

    Returns one row per request, with its `outcome` (done, empty or failed) and report row counts.
    """
    return process_requests(
        read_table(spark, data_dir, "audit_requests"),
        scan_staged_lines(spark, data_dir),
        MemberSources.scan(spark, data_dir),
        request_reports(spark, out_dir or scratch_folder(spark)),
    )
