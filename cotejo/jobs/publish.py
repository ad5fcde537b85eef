"""Route every uploaded line to the accepted, rejected or quarantine table before reporting."""

from pyspark.sql import DataFrame, SparkSession

from cotejo.plans.layout import LINE_COLUMNS
from cotejo.plans.lines import readable, materialize_candidates, select_unreadable
from cotejo.plans.verdicts import is_ok, with_verdict
from cotejo.sources.scratch import scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_id_range, by_month
from cotejo.sources.tables import scan_staged_lines


class PublicationMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the number of uploaded lines."""


class PublishedTables:
    """The three output tables. Use `accepted.read_where(anio=..., mes=...)` to read one billing month."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.accepted = StoredTable(
            spark, f"{out_dir}/accepted", by_month("anio", "mes", sort_by="tit_id")
        )
        self.rejected = StoredTable(
            spark, f"{out_dir}/rejected", by_id_range("load_id")
        )
        self.quarantine = StoredTable(
            spark, f"{out_dir}/quarantine", by_id_range("load_id")
        )

    def publish(self, staged: DataFrame) -> None:
        """Write all three tables as drafts, verify the total row count, then commit (write-audit-publish)."""
        with scratch_scope(staged.sparkSession):
            candidates = materialize_candidates(staged)
            validated = with_verdict(readable(candidates))
            outputs = {
                self.quarantine: select_unreadable(candidates),
                self.rejected: validated.filter(~is_ok()).select(
                    *LINE_COLUMNS, "failed_rules"
                ),
                self.accepted: validated.filter(is_ok()).select(*LINE_COLUMNS),
            }
            drafts = {table: table.draft(df) for table, df in outputs.items()}
            written = sum(draft.rows.count() for draft in drafts.values())
            expected = candidates.count()
        if written != expected:
            raise PublicationMismatchError(
                f"{written} rows were written for {expected} lines; nothing is published"
            )
        for table, draft in drafts.items():
            table.commit(draft)


def publish_accepted_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split all uploaded lines into accepted, rejected and quarantine tables and return the accepted lines."""
    tables = PublishedTables(spark, out_dir or scratch_folder(spark))
    tables.publish(scan_staged_lines(spark, data_dir))
    return tables.accepted.read()
