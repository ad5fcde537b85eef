"""Incrementally update the full audit report as staged lines arrive."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cotejo.jobs.backfill import AuditTables
from cotejo.operators.extract import READABLE
from cotejo.operators.joins import lookup, prefilter, split_by_bloom_filter
from cotejo.plans.amounts import DEFAULT_TOLERANCE, cast_report_amounts
from cotejo.plans.layout import NO_OK, VERDICT
from cotejo.plans.lines import (
    candidate_lines,
    readable,
    select_unreadable,
    drop_readable_payloads,
)
from cotejo.plans.members import MemberSources
from cotejo.plans.report import REPORT_COLUMNS, build_report_rows
from cotejo.plans.verdicts import DUPLICATE_KEY
from cotejo.sources.scratch import materialize
from cotejo.sources.stored import files_with_ids
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    build_batch_writer,
)


class LiveReport:
    """Appends each micro-batch's report rows, rewriting only the files where an existing row has a new duplicate.

    The stored duplicate counts are the job's only state, so lines can arrive arbitrarily late. Lines are
    checked against a snapshot of the member data taken when the job starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        members: MemberSources,
        tolerance: Decimal = DEFAULT_TOLERANCE,
        date_forms: Sequence[str] = (),
    ):
        self.tables = AuditTables(spark, out_dir, tolerance, date_forms)
        self._out_dir = out_dir
        self._members = members.stored()

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        candidates = candidate_lines(staged_df, self.tables.date_forms)
        return build_batch_writer(
            drop_readable_payloads(candidates),
            self._apply,
            self._out_dir,
            split_by=READABLE,
        )

    def _apply(self, candidates: DataFrame, batch_id: int) -> None:
        report = self.tables.report
        self.tables.quarantine.append(select_unreadable(candidates), batch_id)
        if report.has_batch(batch_id):
            return
        new_lines = readable(candidates)
        report_df = build_report_rows(
            new_lines, self._members, self.tables.tolerance
        ).select(*REPORT_COLUMNS)
        stale_files, unchanged_df = [], None
        if (
            report.exists()
            and (existing_df := report.read_around(new_lines)).inputFiles()
        ):
            updated_groups = materialize(self._grown_groups(existing_df, new_lines))
            stale_files = self._files_of(updated_groups, existing_df)
            group_sizes = updated_groups.select(*DUPLICATE_KEY, "group_size")
            possible_matches, unchanged_df = split_by_bloom_filter(
                report.read_files(stale_files), updated_groups, DUPLICATE_KEY
            )
            combined_lines = new_lines.unionByName(
                possible_matches.select(new_lines.columns)
            )
            report_df = _recompute_duplicate_counts(
                lookup(
                    report_df.unionByName(possible_matches),
                    group_sizes,
                    DUPLICATE_KEY,
                    like=combined_lines,
                )
            )
        report.commit(report.draft(report_df, unchanged_df), (), batch_id, stale_files)

    def _grown_groups(self, existing_df: DataFrame, new_lines: DataFrame) -> DataFrame:
        """Return the keys with both existing and new lines, with their updated `group_size` and file ID range."""
        keys_with_file_id = existing_df.select(
            *DUPLICATE_KEY, "cnt_duplicados", self.tables.report.file_id().alias("file")
        )
        existing_keys = prefilter(keys_with_file_id, new_lines, ["load_id"])
        all_keys = existing_keys.unionByName(
            new_lines.select(*DUPLICATE_KEY, lit(1).alias("arrived")),
            allowMissingColumns=True,
        )
        # The group size is null unless the key has both existing and new lines.
        group_size = (F.max("cnt_duplicados") + F.sum("arrived")).alias("group_size")
        grouped = all_keys.dropna(subset=list(DUPLICATE_KEY)).groupBy(*DUPLICATE_KEY)
        group_stats = grouped.agg(
            group_size,
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
        return group_stats.filter(isnotnull("group_size"))

    def _files_of(self, updated_groups: DataFrame, existing_df: DataFrame) -> list[str]:
        """Return the files containing updated groups. Only keys that span multiple files need an extra scan."""
        known_files = files_with_ids(
            existing_df,
            updated_groups.select(explode(array("first_file", "last_file"))),
        )
        multi_file_groups = updated_groups.filter(col("first_file") != col("last_file"))
        return [
            *known_files,
            *self.tables.report.files_holding(
                multi_file_groups.select(*DUPLICATE_KEY), besides=known_files
            ),
        ]


def _recompute_duplicate_counts(df: DataFrame) -> DataFrame:
    verdict = when(isnotnull("group_size"), NO_OK).otherwise(col(VERDICT))
    updated_df = df.withColumns(
        {"cnt_duplicados": coalesce("group_size", "cnt_duplicados"), VERDICT: verdict}
    )
    return updated_df.select(*REPORT_COLUMNS)


def stream_audit_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Decimal = DEFAULT_TOLERANCE,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Stream the staged lines into the audit report, updating earlier verdicts when a late duplicate arrives."""
    staged_df, out_dir = resolve_stream_and_output_dir(
        spark, data_dir, "load_fields", out_dir
    )
    job = LiveReport(
        spark, out_dir, MemberSources.scan(spark, data_dir), tolerance, date_forms
    )
    drain(job.writer(staged_df))
    return cast_report_amounts(job.tables.report.read())
