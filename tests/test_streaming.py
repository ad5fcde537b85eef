"""Test each stream with out-of-order rows in three batches, restarting between batches and interrupting the second."""

import random
from collections import Counter
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cotejo import settings
from cotejo.jobs.backfill import AuditTables
from cotejo.plans.amounts import cast_report_amounts
from cotejo.plans.layout import VERDICT
from cotejo.plans.lines import parse_lines, typed_lines
from cotejo.plans.members import MemberSources, normalize_updates
from cotejo.plans.report import audit_load
from cotejo.sources.tables import read_table, scan_load_catalog, scan_staged_lines
from cotejo.streaming.corrections import LiveCorrections
from cotejo.streaming.daily_quality import DailyQuality
from cotejo.streaming.feeds import (
    drain,
    build_batch_writer,
    replay_table,
    read_file_stream,
)
from cotejo.streaming.reconciliation import LiveReconciliation
from cotejo.streaming.report import LiveReport, stream_audit_report
from cotejo.streaming.roster import LiveRoster, stream_baseline_roster
from cotejo.streaming.screening import LineScreening, stream_line_screening
from tests.builders import (
    make_arrow_table,
    make_dataframe,
    payload,
    make_roster_payload,
    collect_sorted_rows,
    update,
)
from tests.expected import assert_same_rows, to_multiset
from tests.scans import Scan, recorded_scans
from tests.stops import stopping_before_commit


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, awkward, landing) -> Callable:
    def run_batches(
        table_name: str,
        create_job: Callable,
        get_last_written_table: Callable | None = None,
    ):
        source_table = pq.read_table(f"{awkward.data_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(len(source_table)), len(source_table)
        )
        for batch_index in range(3):
            pq.write_table(
                source_table.take(shuffled_indices[batch_index::3]),
                landing / f"{batch_index}.parquet",
            )
            job = create_job()
            if batch_index == 1 and get_last_written_table:
                with stopping_before_commit(get_last_written_table(job)):
                    drain(job.writer(read_file_stream(spark, str(landing), table_name)))
            else:
                drain(job.writer(read_file_stream(spark, str(landing), table_name)))
        return job

    return run_batches


def test_live_report(spark, awkward, deliver, out_dir):
    members = MemberSources.scan(spark, awkward.data_dir)
    report_job = deliver(
        "load_fields",
        lambda: LiveReport(spark, out_dir, members),
        lambda job: job.tables.report,
    )
    assert_same_rows(report_job.tables.report.read(), awkward.table("stored_report"))
    assert_same_rows(
        report_job.tables.quarantine.read(), awkward.table("quarantined_lines")
    )


def test_line_screening(spark, awkward, deliver, out_dir):
    screening_job = deliver("load_fields", lambda: LineScreening(spark, out_dir))
    assert_same_rows(screening_job.read(), awkward.table("stream_line_screening"))


def test_live_roster(spark, awkward, deliver, out_dir):
    loads_df = scan_load_catalog(spark, awkward.data_dir)
    roster_job = deliver(
        "load_fields",
        lambda: LiveRoster(spark, out_dir, loads_df),
        lambda job: job.roster,
    )
    assert_same_rows(roster_job.roster.read(), awkward.table("baseline_roster"))


def test_live_reconciliation(spark, awkward, deliver, out_dir):
    def create_job() -> LiveReconciliation:
        job = LiveReconciliation(spark, out_dir)
        job.start_from(typed_lines(spark, awkward.data_dir))
        return job

    reconciliation_job = deliver(
        "affiliate_updates", create_job, lambda job: job.reconciliation
    )
    assert_same_rows(
        cast_report_amounts(reconciliation_job.reconciliation.read()),
        awkward.table("stream_update_reconciliation"),
    )


def test_live_corrections(spark, awkward, deliver, out_dir):
    corrections_job = deliver(
        "line_corrections",
        lambda: LiveCorrections(spark, out_dir),
        lambda job: job.received,
    )
    assert_same_rows(
        corrections_job.line_states().drop("fecha_correccion"),
        awkward.table("stream_line_corrections"),
    )


def test_daily_quality(spark, awkward, deliver, out_dir):
    staged_df = scan_staged_lines(spark, awkward.data_dir)
    quality_job = deliver(
        "loads", lambda: DailyQuality(spark, out_dir, staged_df), lambda job: job.loads
    )
    assert_same_rows(quality_job.days.read(), awkward.table("stream_daily_quality"))


@pytest.mark.parametrize(
    "table", ["load_fields", "affiliate_updates", "line_corrections"]
)
def test_small_batch_has_no_write_amplification(spark, landing, out_dir, table):
    if table == "load_fields":
        job = LiveRoster(
            spark, out_dir, make_dataframe(spark, "loads", [(1, "initial_base.csv", 1)])
        )
        rows = [
            (1, n, make_roster_payload(f"U{n % 300}", "CC", str(n)), 1)
            for n in range(310)
        ]
    elif table == "affiliate_updates":
        job = LiveReconciliation(spark, out_dir)
        staged_rows = [(1, n, payload(cod_usuario=f"U{n}"), 1) for n in range(600)]
        job.start_from(parse_lines(make_dataframe(spark, "load_fields", staged_rows)))
        rows = [update(f"U{n}") for n in range(310)]
    else:
        job = LiveCorrections(spark, out_dir)
        rows = [
            (n, n % 300, 1, "D", None, None, datetime(2024, 1, 1)) for n in range(310)
        ]
    cumulative_row_counts = []
    for batch_index, batch in enumerate([rows[:300], rows[300:]]):
        pq.write_table(
            make_arrow_table(table, batch), landing / f"{batch_index}.parquet"
        )
        drain(job.writer(read_file_stream(spark, str(landing), table)))
        cumulative_row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in Path(out_dir).rglob("*.parquet")
            )
        )
    assert cumulative_row_counts[1] - cumulative_row_counts[0] == 10


def test_late_duplicate_does_not_shuffle_unaffected_rows(spark, landing, out_dir):
    empty_dfs = (
        make_dataframe(spark, name, [])
        for name in ("load_fields", "loads", "affiliate_updates")
    )
    report_job = LiveReport(spark, out_dir, MemberSources.from_tables(*empty_dfs))
    report_table = report_job.tables.report
    shuffled_row_counts = []
    original_draft = report_table.draft

    def spy_on_draft(df, *args):
        shuffled_row_counts.append(df.count())
        return original_draft(df, *args)

    report_table.draft = spy_on_draft
    rows = [(1, n, payload(tit_id=str(n % 300)), 1) for n in range(301)]
    for batch_index, batch in enumerate([rows[:300], rows[300:]]):
        pq.write_table(
            make_arrow_table("load_fields", batch), landing / f"{batch_index}.parquet"
        )
        drain(report_job.writer(read_file_stream(spark, str(landing), "load_fields")))
    assert shuffled_row_counts == [300, 2]
    assert collect_sorted_rows(report_table.read(), "linea", "cnt_duplicados") == [
        (n, 1 if n % 300 else 2) for n in range(301)
    ]


def run_report_batches(
    spark, landing, out_dir, *batches
) -> tuple[AuditTables, list[Scan]]:
    """Stream batches of staged rows through LiveReport and return its tables and the last batch's scans."""
    empty_dfs = (
        make_dataframe(spark, name, [])
        for name in ("load_fields", "loads", "affiliate_updates")
    )
    report_job = LiveReport(spark, out_dir, MemberSources.from_tables(*empty_dfs))
    for batch_index, batch in enumerate(batches):
        pq.write_table(
            make_arrow_table("load_fields", batch), landing / f"{batch_index}.parquet"
        )
        with recorded_scans() as scans:
            drain(
                report_job.writer(read_file_stream(spark, str(landing), "load_fields"))
            )
    return report_job.tables, scans


def test_batch_finds_late_duplicates_and_their_files_in_one_scan(
    spark, landing, out_dir
):
    tables, scans = run_report_batches(
        spark, landing, out_dir, [(1, 1, payload(), 1)], [(1, 2, payload(), 1)]
    )
    assert collect_sorted_rows(tables.report.read(), "linea", "cnt_duplicados") == [
        (1, 2),
        (2, 2),
    ]
    assert (
        sum(
            f"{out_dir}/report" in scan.paths and VERDICT not in scan.columns
            for scan in scans
        )
        == 1
    )
    assert [scan.prunes_partitions for scan in scans if "valor" in scan.columns] == [
        True
    ]


def test_late_duplicate_updates_only_matching_rows_across_all_files(
    spark, landing, out_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.FILE_ROWS, 1)
    # Synthetic rows: a duplicate, one with a null key column, a malformed one and two with null payloads.
    duplicate_row = (-40_000, 1, payload(), 1)
    null_key_row = (-40_000, 2, payload(tit_id=None), 1)
    malformed_row = (1, 3, payload(nov_iva="?"), 1)
    null_payload_rows = [(1, 4, None, 1), (None, None, None, None)]
    late_batch = [duplicate_row, null_key_row, malformed_row, *null_payload_rows]
    earlier_batch = [
        *late_batch,
        duplicate_row,
        duplicate_row,
        duplicate_row,
        (1, None, payload(), 1),
    ]
    tables, _ = run_report_batches(
        session,
        landing,
        f"{out_dir}/a folder",
        null_payload_rows,
        earlier_batch,
        late_batch,
    )
    expected = [(None, 1, "OK"), *[(1, 5, "NO OK")] * 5, *[(2, 0, "NO OK")] * 2]
    assert (
        collect_sorted_rows(tables.report.read(), "linea", "cnt_duplicados", VERDICT)
        == expected
    )
    assert collect_sorted_rows(tables.quarantine.read()) == [malformed_row] * 2
    assert len(tables.report.unused_files()) == 4


def test_late_entry_moves_load_to_earlier_date_and_removes_empty_day(
    spark, landing, out_dir
):
    quality_job = DailyQuality(
        spark,
        out_dir,
        make_dataframe(spark, "load_fields", [(1, 1, payload(nov_tipo="?"), 1)]),
    )
    for day in (20, 10):
        load_row = (1, "a.csv", 1, 1, datetime(2024, 3, day, 23, 59))
        pq.write_table(
            make_arrow_table("loads", [load_row]), landing / f"{day}.parquet"
        )
        drain(quality_job.writer(read_file_stream(spark, str(landing), "loads")))
        assert collect_sorted_rows(quality_job.days.read()) == [
            (date(2024, 3, day), 1, 0, 1, 0, 1071)
        ]


def test_replay_delivers_each_row_exactly_once_across_batches(spark, awkward, out_dir):
    batches = []
    drain(
        build_batch_writer(
            replay_table(spark, awkward.data_dir, "loads"),
            lambda batch_df, _: batches.append(to_multiset(batch_df)),
            out_dir,
        )
    )
    assert len(batches) >= 3
    assert sum(batches, Counter()) == to_multiset(
        read_table(spark, awkward.data_dir, "loads")
    )


def test_restart_with_same_output_dir_processes_only_new_files(
    spark, tmp_path, out_dir
):
    table_dir = tmp_path / "load_fields.parquet"
    table_dir.mkdir()
    for name in ("loads", "affiliate_updates"):
        pq.write_table(make_arrow_table(name, []), tmp_path / f"{name}.parquet")
    for run_number in (1, 2):
        pq.write_table(
            make_arrow_table("load_fields", [(1, run_number, payload(), 1)]),
            table_dir / f"{run_number}.parquet",
        )
        report_df = stream_audit_report(spark, str(tmp_path), out_dir)
        assert collect_sorted_rows(report_df, "linea", "cnt_duplicados") == [
            (line + 1, run_number) for line in range(run_number)
        ]


def test_single_file_table_can_be_streamed(spark, awkward, out_dir):
    for _ in range(2):
        assert_same_rows(
            stream_baseline_roster(spark, awkward.data_dir, out_dir),
            awkward.table("baseline_roster"),
        )


def test_streaming_roster_gives_same_audit_report_as_batch_roster(spark, sample):
    members = MemberSources(
        normalize_updates(spark, sample.data_dir),
        stream_baseline_roster(spark, sample.data_dir),
    )
    assert_same_rows(
        audit_load(scan_staged_lines(spark, sample.data_dir), members, 1),
        sample.table("audit_report"),
    )


def test_replayed_batch_does_not_duplicate_alerts(spark, awkward, out_dir):
    """Simulate a failure after alerts are written but before the batch is committed to the checkpoint."""
    stream_line_screening(spark, awkward.data_dir, out_dir)
    for commit_file in Path(out_dir, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    assert_same_rows(
        stream_line_screening(spark, awkward.data_dir, out_dir),
        awkward.table("stream_line_screening"),
    )
