from datetime import date, datetime

import pytest

from cotejo.cli import get_audit_commands, main
from cotejo.plans.roster import ROSTER_COLUMNS
from tests.builders import payload, collect_sorted_rows, write_tables


def test_command_accepts_parameters_and_saves_result(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", load_fields=[(1, 1, payload(), 1), (7, 1, payload(), 1)]
    )
    main(
        [
            "audit_report",
            data_dir,
            "--load-id",
            "7",
            "--tolerance",
            "171",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "load_id", "aud_arch_ok_12"
    ) == [(7, True)]


def test_job_output_can_override_input_table(spark, tmp_path):
    correction = (
        1,
        1,
        1,
        "U",
        payload(nov_fec_ini_periodo="5/3/2024"),
        1,
        datetime(2024, 1, 1),
    )
    data_dir = write_tables(
        tmp_path / "in",
        load_fields=[(1, 1, payload(), 1)],
        line_corrections=[correction],
    )
    main(["merge_line_corrections", data_dir, "--out-dir", f"{tmp_path}/merged"])
    spark.createDataFrame(
        [("U1", "CC", "777", 9, 1)], list(ROSTER_COLUMNS)
    ).write.parquet(f"{tmp_path}/roster")
    table_args = [
        "--table",
        "load_fields",
        f"{tmp_path}/merged/corrected_lines",
        "--table",
        "roster",
        f"{tmp_path}/roster",
    ]
    main(
        [
            "audit_report",
            data_dir,
            *table_args,
            "--date-forms",
            "day/month/year",
            "--save",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "nov_fec_ini_periodo", "ben_id_cross") == [
        (date(2024, 3, 5), "777")
    ]


def test_job_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        main(["audit_all_loads", "anywhere"])
    assert "--out-dir" in capsys.readouterr().err


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in get_audit_commands())
