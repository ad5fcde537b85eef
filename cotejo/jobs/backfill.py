"""Backfill the stored audit report for multiple loads in one run."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cotejo.plans.amounts import DEFAULT_TOLERANCE, cast_report_amounts
from cotejo.plans.lines import readable, materialize_candidates, select_unreadable
from cotejo.plans.loads import load_ids
from cotejo.plans.members import MemberSources
from cotejo.plans.report import REPORT_COLUMNS, build_report_rows
from cotejo.sources.scratch import materialize, scratch_folder
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import scan_staged_lines


class AuditTables:
    """The report table and the quarantine table for unreadable lines, both partitioned by load ID range.

    Amounts are checked within `tolerance`. `date_forms` lists date formats accepted in addition to year-first ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        tolerance: Decimal = DEFAULT_TOLERANCE,
        date_forms: Sequence[str] = (),
    ):
        self.report = StoredTable(spark, f"{out_dir}/report", by_id_range("load_id"))
        self.quarantine = StoredTable(
            spark, f"{out_dir}/quarantine", by_id_range("load_id")
        )
        self.tolerance = tolerance
        self.date_forms = date_forms

    def audit(
        self, staged: DataFrame, members: MemberSources, ids: DataFrame | None = None
    ) -> None:
        """Audit the complete loads in `staged`, optionally filtered to `ids`, and replace their stored results."""
        candidates = materialize_candidates(staged, ids, self.date_forms)
        if ids is None:
            # Replacing stored loads reads their IDs several times; an initial run never reads them.
            ids = (
                materialize(load_ids(staged))
                if self.report.exists()
                else load_ids(staged)
            )
        self.report.replace(
            ids,
            build_report_rows(readable(candidates), members, self.tolerance).select(
                *REPORT_COLUMNS
            ),
        )
        self.quarantine.replace(ids, select_unreadable(candidates))

    def load_report(self, load_id: int) -> DataFrame:
        """Read the stored report for one load, scanning only its partition."""
        return self.report.read_where(load_id=load_id)


def audit_all_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Audit every load and store the report, quarantining unreadable lines instead of failing."""
    tables = AuditTables(spark, out_dir or scratch_folder(spark), tolerance, date_forms)
    tables.audit(
        scan_staged_lines(spark, data_dir), MemberSources.scan(spark, data_dir)
    )
    return cast_report_amounts(tables.report.read())
