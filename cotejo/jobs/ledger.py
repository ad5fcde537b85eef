"""Run the scheduled audit incrementally, tracking processed loads in a ledger."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from cotejo.jobs.backfill import AuditTables
from cotejo.plans.amounts import DEFAULT_TOLERANCE
from cotejo.plans.loads import middle_load_id
from cotejo.plans.members import MemberSources
from cotejo.plans.verdicts import is_ok
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import scan_staged_lines


class ScheduledAudit:
    """An incremental audit of loads not yet recorded in the ledger.

    The ledger is written last. An interrupted run leaves its loads unrecorded, and the next
    run replaces any partial output for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        tolerance: Decimal = DEFAULT_TOLERANCE,
        date_forms: Sequence[str] = (),
    ):
        self.tables = AuditTables(spark, out_dir, tolerance, date_forms)
        self.ledger = StoredTable(spark, f"{out_dir}/ledger", by_id_range("load_id"))

    def run(
        self, staged: DataFrame, members: MemberSources, up_to_load: int | None = None
    ) -> bool:
        """Audit and record pending loads up to and including `up_to_load`. Return whether there was work to do."""
        if up_to_load is not None:
            staged = staged.filter(col("load_id") <= up_to_load)
        with scratch_scope(staged.sparkSession):
            pending = materialize(self.pending_loads(staged))
            if self.ledger.exists() and pending.isEmpty():
                return False
            ids = pending.select("load_id")
            self.tables.audit(staged, members, ids)
            self.ledger.append(self._entries(pending))
        return True

    def pending_loads(self, staged: DataFrame) -> DataFrame:
        """Return row counts for loads missing from the ledger, reading only `load_id` from the staging table."""
        row_counts = (
            staged.filter(isnotnull("load_id"))
            .groupBy("load_id")
            .agg(count("*").alias("staged_rows"))
        )
        return (
            row_counts.join(self.ledger.read(), "load_id", "left_anti")
            if self.ledger.exists()
            else row_counts
        )

    def _entries(self, pending: DataFrame) -> DataFrame:
        """Build ledger entries from counts of the rows actually written."""
        reported = self.tables.report.read_around(pending).groupBy("load_id")
        reported = reported.agg(
            count("*").alias("report_rows"), count_if(is_ok()).alias("ok_rows")
        )
        quarantined = self.tables.quarantine.read_around(pending).groupBy("load_id")
        quarantined = quarantined.agg(count("*").alias("quarantined_lines"))
        row_counts = (
            pending.join(reported, "load_id", "left")
            .join(quarantined, "load_id", "left")
            .fillna(0)
        )
        return row_counts.withColumn("run_number", lit(self._last_run() + 1))

    def _last_run(self) -> int:
        return (
            self.ledger.exists()
            and self.ledger.read().agg(F.max("run_number")).first()[0]
        ) or 0


def audit_new_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Audit unprocessed loads and return the ledger.

    The older half of the loads is committed in a separate run to save progress on a large backlog.
    The audit then repeats until no loads are pending.
    """
    audit = ScheduledAudit(
        spark, out_dir or scratch_folder(spark), tolerance, date_forms
    )
    staged = scan_staged_lines(spark, data_dir)
    members = MemberSources.scan(spark, data_dir).stored()
    audit.run(staged, members, up_to_load=middle_load_id(staged))
    while audit.run(staged, members):
        pass
    return audit.ledger.read()
