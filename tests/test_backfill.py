"""Tests for the scans a backfill performs on its initial run and on a rerun."""

from cotejo.jobs.backfill import AuditTables, audit_all_loads
from tests.builders import payload, collect_sorted_rows, write_tables
from tests.scans import recorded_scans


def test_backfill_prunes_quarantine_scan_and_avoids_redundant_load_id_scans(
    spark, tmp_path
):
    # Synthetic data: a duplicated valid line, a duplicated malformed line, and lines with nulls in each column.
    valid_row = (1, 1, payload(), 1)
    malformed_row = (2, None, payload(nov_iva="?"), None)
    rows_with_nulls = [
        (1, 2, payload(tit_id=None), 1),
        (1, 3, None, 1),
        (None, 4, payload(), 1),
    ]
    data_dir = write_tables(
        tmp_path,
        load_fields=[
            valid_row,
            valid_row,
            malformed_row,
            malformed_row,
            *rows_with_nulls,
        ],
    )
    for expected_id_scans in (0, 1):
        with recorded_scans() as scans:
            report_df = audit_all_loads(spark, data_dir, f"{tmp_path}/out")
        assert collect_sorted_rows(report_df, "linea", "cnt_duplicados") == [
            (1, 2),
            (1, 2),
            (2, 0),
        ]
        assert collect_sorted_rows(
            AuditTables(spark, f"{tmp_path}/out").quarantine.read()
        ) == [malformed_row, malformed_row]
        assert (
            sum(
                "load_fields" in scan.paths and scan.columns == {"load_id"}
                for scan in scans
            )
            == expected_id_scans
        )
        scratch_scans = [scan for scan in scans if data_dir not in scan.paths]
        assert [
            scan.prunes_partitions for scan in scratch_scans if "valor" in scan.columns
        ] == [True]
