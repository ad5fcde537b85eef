"""Tests for batch job guarantees: auxiliary tables, idempotent reruns and failure recovery."""

import csv
import json
import re
import shutil
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import day, lit

from cotejo.jobs.backfill import AuditTables, audit_all_loads
from cotejo.jobs.corrections import (
    CorrectedStaging,
    merge_line_corrections,
    reaudit_after_corrections,
)
from cotejo.jobs.current import current_adjustments, merge_loads
from cotejo.jobs.ledger import ScheduledAudit
from cotejo.jobs.publish import PublishedTables, PublicationMismatchError
from cotejo.jobs.rejections import export_rejection_files
from cotejo.jobs.requests import audit_requested_loads, request_reports
from cotejo.jobs.retraction import Retraction
from cotejo.jobs.uploads import (
    UploadStaging,
    audit_uploaded_files,
    stage_uploaded_files,
)
from cotejo.plans.amounts import cast_report_amounts
from cotejo.plans.layout import STAGED_COLUMNS, VERDICT
from cotejo.plans.loads import active_loads, load_ids, filter_by_load_ids
from cotejo.plans.members import MemberSources
from cotejo.plans.report import audit_report
from cotejo.sources.tables import read_table, scan_load_catalog, scan_staged_lines
from cotejo.sources.versions import current_version
from tests.builders import (
    make_dataframe,
    payload,
    make_roster_payload,
    collect_sorted_rows,
    write_tables,
)
from tests.expected import ExpectedResults, assert_same_rows, to_multiset
from tests.stops import stopping_before_commit


@pytest.fixture
def staged(spark, awkward):
    return scan_staged_lines(spark, awkward.data_dir)


@pytest.fixture
def members(spark, awkward):
    return MemberSources.scan(spark, awkward.data_dir)


def test_backfill_overwrites_loads_instead_of_appending(
    spark, awkward, staged, members, tmp_path
):
    audit_all_loads(spark, awkward.data_dir, str(tmp_path))
    tables = AuditTables(spark, str(tmp_path))
    tables.audit(staged.filter("load_id IN (1, 40000)"), members)
    assert_same_rows(tables.report.read(), awkward.table("stored_report"))
    assert_same_rows(tables.quarantine.read(), awkward.table("quarantined_lines"))

    other_loads_df = tables.report.read().filter("load_id != 2")
    tables.audit(staged.filter("load_id = 2").withColumn("estado", lit(0)), members)
    assert tables.load_report(2).count() == 0
    assert_same_rows(tables.report.read(), other_loads_df)


def test_scheduled_audit_resumes_after_failure(
    spark, awkward, staged, members, tmp_path
):
    audit = ScheduledAudit(spark, str(tmp_path))
    audit.run(staged, members, up_to_load=1000)
    committed_files = set(audit.tables.report.read().inputFiles())
    with stopping_before_commit(audit.ledger):
        audit.run(staged, members, up_to_load=50_000)

    audit = ScheduledAudit(spark, str(tmp_path))
    assert audit.run(staged, members)
    written_paths = set(tmp_path.rglob("*"))
    assert not audit.run(staged, members)
    assert set(tmp_path.rglob("*")) == written_paths
    assert committed_files < set(audit.tables.report.read().inputFiles())
    assert_same_rows(audit.tables.report.read(), awkward.table("stored_report"))
    assert_same_rows(audit.tables.quarantine.read(), awkward.table("quarantined_lines"))
    ledger_df = audit.ledger.read()
    assert_same_rows(
        ledger_df.drop("run_number"),
        awkward.table("audit_new_loads").drop_columns("run_number"),
    )
    assert all(
        run == (1 if load_id <= 1000 else 2)
        for load_id, run in collect_sorted_rows(ledger_df, "load_id", "run_number")
    )


def test_each_completed_request_has_its_own_report(spark, awkward, tmp_path):
    outcomes = audit_requested_loads(spark, awkward.data_dir, str(tmp_path)).collect()
    reports = request_reports(spark, str(tmp_path))
    completed = [row for row in outcomes if row.outcome == "done"]
    assert {row.outcome for row in outcomes} == {"done", "failed", "empty"}
    assert {row.request_id for row in reports.read().collect()} == {
        row.request_id for row in completed
    }
    request = max(completed, key=lambda row: row.tolerance_used)
    assert_same_rows(
        cast_report_amounts(
            reports.read_where(request_id=request.request_id).drop("request_id")
        ),
        audit_report(
            spark, awkward.data_dir, request.p_load_id, request.tolerance_used
        ),
    )


def test_publication_accounts_for_every_line(spark, awkward, staged, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    for _ in range(2):
        tables.publish(staged)
    expected_rejected = Counter(
        (row["linea"], row["failed_rules"])
        for row in awkward.rows("judged_lines")
        if row["broken"]
    )
    assert (
        to_multiset(tables.rejected.read().select("linea", "failed_rules"))
        == expected_rejected
    )
    assert_same_rows(tables.accepted.read(), awkward.table("publish_accepted_lines"))
    assert_same_rows(tables.quarantine.read(), awkward.table("quarantined_lines"))
    january_files = tables.accepted.read_where(anio=2024, mes=1).inputFiles()
    assert january_files and all("=202401/" in path for path in january_files)


def test_publication_aborts_on_row_count_mismatch(spark, staged, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    write_draft = tables.rejected.draft
    with patch.object(tables.rejected, "draft", lambda df: write_draft(df.limit(1))):
        with pytest.raises(PublicationMismatchError):
            tables.publish(staged)
    assert not (
        tables.accepted.exists()
        or tables.rejected.exists()
        or tables.quarantine.exists()
    )


def test_current_adjustments_are_independent_of_merge_order(
    spark, awkward, staged, tmp_path
):
    active_df = filter_by_load_ids(
        staged, active_loads(scan_load_catalog(spark, awkward.data_dir))
    )
    current_table = current_adjustments(spark, str(tmp_path))
    merge_loads(current_table, active_df.filter("load_id > 3"))
    with stopping_before_commit(current_table):
        merge_loads(current_table, active_df.filter("load_id <= 80"))
    merge_loads(current_table, active_df.filter("load_id <= 80"))
    assert_same_rows(current_table.read(), awkward.table("upsert_current_adjustments"))


def test_retraction_rolls_back_withdrawn_loads(spark, awkward, staged, tmp_path):
    loads_df = scan_load_catalog(spark, awkward.data_dir)
    retraction = Retraction(spark, str(tmp_path))
    merge_loads(
        retraction.current, staged, load_ids(loads_df.filter("estado IN (0, 1)"))
    )
    with stopping_before_commit(retraction.current):
        retraction.retract(staged, loads_df)
    retraction.retract(staged, loads_df)
    assert_same_rows(
        retraction.current.read(), awkward.table("upsert_current_adjustments")
    )
    assert_same_rows(
        retraction.changes.read(), awkward.table("retract_withdrawn_loads")
    )


def test_upload_audit_matches_staged_audit_with_normalized_dates(
    spark, sample, tmp_path
):
    cells_by_line = defaultdict(dict)
    for cell in sample.rows("stage_uploaded_files"):
        year_first = re.sub(
            r"\A *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *\Z",
            r"\3/\2/\1",
            cell["json_value"],
        )
        is_date = cell["json_key"].startswith("Fecha")
        cells_by_line[cell["load_id"], cell["linea"]][cell["json_key"]] = (
            year_first if is_date else cell["json_value"]
        )
    # Restage the roster as a separate load, with an ID that does not collide with any upload.
    roster_rows = [
        (-1, 1, make_roster_payload(*list(row.values())[:3]), 1)
        for row in sample.rows("baseline_roster")
    ]
    staged_rows = [
        (*line_key, json.dumps(cells), 1) for line_key, cells in cells_by_line.items()
    ]
    data_dir = write_tables(
        tmp_path,
        load_fields=staged_rows + roster_rows,
        loads=[(-1, "initial_base.csv", 1)],
    )
    shutil.copyfile(
        f"{sample.data_dir}/affiliate_updates.parquet",
        tmp_path / "affiliate_updates.parquet",
    )
    report_df = audit_uploaded_files(spark, sample.data_dir, tolerance=Decimal("0.01"))
    ExpectedResults(data_dir).check("stored_report", report_df.toArrow())


def test_rejection_files_are_grouped_by_load_and_sorted_by_line(
    strained, awkward, tmp_path
):
    export_rejection_files(strained, awkward.data_dir, f"{tmp_path}/out")
    exported_load_ids = []
    for path in Path(current_version(strained, f"{tmp_path}/out")).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            for load_id, rows in groupby(
                csv.DictReader(file), key=lambda row: row["load_id"]
            ):
                line_numbers = [float(row["linea"] or "inf") for row in rows]
                assert line_numbers == sorted(line_numbers)
                exported_load_ids.append(int(load_id))
    assert sorted(exported_load_ids) == sorted(
        {row["load_id"] for row in awkward.rows("export_rejection_files")}
    )
    assert list(tmp_path.glob("out/*/load-*.csv"))


def test_rejection_files_preserve_payloads_exactly(spark, tmp_path):
    # Synthetic payloads covering everything that a CSV writer or reader might alter.
    invalid = payload(nov_tipo='a "b", \\ ñ😀 \\" ""  \x85\ufeff', tit_id="x" * 100_000)
    texts = [
        invalid,
        f"  {invalid} ",
        f"\t{invalid}\r",
        f"\r\n{invalid}\r\n",
        f"\n\n{invalid}\n",
        invalid.replace(", ", ",\r", 1),
    ]
    texts.append(json.dumps(json.loads(invalid), indent=2).replace("\n", "\r\n"))
    staged_rows = [
        (1, line_number or None, text, 1) for line_number, text in enumerate(texts)
    ]
    exported_df = export_rejection_files(
        spark, write_tables(tmp_path, load_fields=staged_rows)
    )
    assert to_multiset(exported_df.select("linea", "valor")) == Counter(
        row[1:3] for row in staged_rows
    )


def test_restaging_a_load_overwrites_its_rows(spark, tmp_path):
    tables = UploadStaging(spark, str(tmp_path))
    tables.stage(
        make_dataframe(
            spark,
            "upload_lines",
            [(1, 1, "a,b"), (1, 2, "cut"), (1, 3, "1,2"), (2, 1, '"a'), (2, 2, "x")],
        )
    )
    assert collect_sorted_rows(tables.quarantine.read()) == [
        (1, 2, "cut"),
        (2, 1, '"a'),
        (2, 2, "x"),
    ]
    tables.stage(
        make_dataframe(spark, "upload_lines", [(1, 1, "a;b;a"), (1, 2, '1;" ""x"";";')])
    )
    assert collect_sorted_rows(tables.quarantine.read()) == [(2, 1, '"a'), (2, 2, "x")]
    staged_df = tables.staging.read()
    assert staged_df.dtypes == make_dataframe(spark, "load_fields", []).dtypes
    assert [json.loads(row[2]) for row in collect_sorted_rows(staged_df)] == [
        {"a": "a", "b": "b"},
        {"a": "", "b": ' "x";'},
    ]


def test_correction_merges_are_order_independent_and_idempotent(
    spark, awkward, staged, tmp_path
):
    corrections_df = read_table(spark, awkward.data_dir, "line_corrections")
    is_newer = day("fecha_correccion") == 2
    staging = CorrectedStaging(spark, str(tmp_path))
    staging.take_in(staged)
    with stopping_before_commit(staging.lines):
        staging.merge(corrections_df.filter(is_newer))
    for batch_filter in (is_newer, ~is_newer):
        staging.merge(corrections_df.filter(batch_filter))
    assert_same_rows(staging.read(), awkward.table("merge_line_corrections"))
    staging.merge(corrections_df)
    assert_same_rows(staging.read(), awkward.table("merge_line_corrections"))
    assert_same_rows(
        staging.set_aside.read(),
        corrections_df.filter("accion IS NULL OR accion = 'u'").distinct(),
    )


def test_late_arriving_rows_are_merged_into_corrected_table(spark, tmp_path):
    corrections = [
        (1, 1, 1, "U", "new", 1, datetime(2024, 1, 1)),
        (2, 3, 1, "D", None, None, datetime(2024, 1, 1)),
    ]
    initial_rows = [(1, 1, "old", 1), (2, 1, "a", 1), (None, 1, "b", 1)]
    late_rows = [
        (1, 1, "old again", 1),
        (1, 2, "c", 1),
        (3, 1, "deleted", 1),
        (3, 2, "d", 1),
        (None, 1, "b", 1),
    ]
    for run, staged_rows in enumerate([initial_rows, initial_rows + late_rows]):
        data_dir = write_tables(
            tmp_path / str(run), load_fields=staged_rows, line_corrections=corrections
        )
        merged_df = merge_line_corrections(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(merged_df, "valor", "correction_id") == [
        *((text, None) for text in "abbcd"),
        ("new", 1),
    ]


def test_initial_merge_writes_each_line_once(either, tmp_path):
    timestamp = datetime(2024, 1, 1)
    staged_rows = [(n % 10, n, "old", 1) for n in range(200)]
    corrections = [
        (1, 1, 1, "U", "new", 1, timestamp),
        (2, 2, 2, "D", None, None, timestamp),
        (3, 77, 1, "U", "added", 1, timestamp),
    ]
    data_dir = write_tables(
        tmp_path,
        load_fields=staged_rows,
        line_corrections=[*corrections, (4, 1, None, "U", "no", 1, timestamp)],
    )
    merged_df = merge_line_corrections(either, data_dir, f"{tmp_path}/out")
    assert Counter(collect_sorted_rows(merged_df, "valor")) == {
        ("old",): 198,
        ("new",): 1,
        ("added",): 1,
    }
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "out/corrected_lines").rglob("*.parquet")
        )
        == 200
    )


def test_staging_supports_long_header_names(spark, tmp_path):
    header = "h" * 60_000
    data_dir = write_tables(
        tmp_path, upload_lines=[(1, 1, f"a,{header}"), (1, 2, "1.0,2")]
    )
    expected = [
        (1, 1, "a", "a"),
        (1, 1, header, header),
        (1, 2, "a", "1.0"),
        (1, 2, header, "2"),
    ]
    assert collect_sorted_rows(stage_uploaded_files(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("session", "tables"), [("spark", "sample"), ("strained", "awkward")]
)
def test_reaudit_matches_diff_of_two_full_audits(request, session, tables, tmp_path):
    spark = request.getfixturevalue(session)
    before = request.getfixturevalue(tables)
    corrected_rows = [
        [row[name] for name in STAGED_COLUMNS]
        for row in before.rows("merge_line_corrections")
    ]
    after = ExpectedResults(
        write_tables(tmp_path / "corrected", load_fields=corrected_rows)
    )

    def get_verdicts_by_line(expected: ExpectedResults) -> dict:
        rows = sorted(
            expected.rows("line_verdicts"), key=lambda row: row[VERDICT] == "NO OK"
        )
        return {
            (row["load_id"], row["linea"]): row[VERDICT]
            for row in rows
            if row["linea"] is not None
        }

    old_verdicts = get_verdicts_by_line(before)
    new_verdicts = get_verdicts_by_line(after)
    corrected_keys = {
        (row["load_id"], row["linea"]) for row in before.rows("stream_line_corrections")
    }
    expected_changes = Counter(
        (
            *key,
            old_verdicts.get(key, "ABSENT"),
            new_verdicts.get(key, "ABSENT"),
            key in corrected_keys,
        )
        for key in old_verdicts | new_verdicts
        if old_verdicts.get(key) != new_verdicts.get(key)
    )
    assert {change[-1] for change in expected_changes} == {True, False}
    assert (
        to_multiset(
            reaudit_after_corrections(spark, before.data_dir, f"{tmp_path}/out")
        )
        == expected_changes
    )
