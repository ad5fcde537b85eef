"""Report edge cases not covered by the `sample` and `awkward` datasets."""

from datetime import date
from decimal import Decimal

from cotejo.duplicates.periods import overlapping_periods
from cotejo.finance.sampling import sample_by_amount
from cotejo.finance.strict import day_count_reconciliation, strict_verdicts
from cotejo.finance.totals import approx_distinct_members
from cotejo.members.identities import identity_near_matches
from cotejo.plans.layout import ROSTER_FILE_NAME
from cotejo.quality.drift import monthly_mix_drift, payload_key_drift
from cotejo.quality.integrity import staging_integrity
from tests.builders import (
    make_dataframe,
    payload,
    make_roster_payload,
    collect_sorted_rows,
    update,
    write_tables,
)


def test_strict_pass_requires_single_update_matching_identity_and_rate(spark, tmp_path):
    staged_rows = [
        (1, n, payload(tit_id=user, cod_usuario=user), 1)
        for n, user in enumerate(["split", "whole"])
    ]
    mismatches = [{"number": "999"}, {"rate": "5"}]
    updates = [
        update(user, **mismatch)
        for user in ("split", "whole")
        for mismatch in mismatches
    ] + [update("whole", kind="")]
    statuses_df = strict_verdicts(
        spark,
        write_tables(tmp_path, load_fields=staged_rows, affiliate_updates=updates),
    )
    assert collect_sorted_rows(statuses_df, "update_count", "strict_status") == [
        (2, "identity"),
        (3, "pass"),
    ]


def test_day_tolerance_is_inclusive(spark, tmp_path):
    staged_rows = [
        (1, n, payload(nov_dias_cobrados=days), 1)
        for n, days in enumerate(["11", "11.000001", ""])
    ]
    reconciled_df = day_count_reconciliation(
        spark, write_tables(tmp_path, load_fields=staged_rows), day_tolerance=1
    )
    assert collect_sorted_rows(reconciled_df, "linea", "period_days_ok") == [
        (0, True),
        (1, False),
        (2, None),
    ]


def test_overlap_detection_handles_max_date_and_excludes_adjacent_periods(
    spark, tmp_path
):
    periods = [
        ("0001-01-01", "2024-01-31"),
        ("2024-02-01", "9999-12-31"),
        *[("9999-12-30", "9999-12-31")] * 2,
    ]
    staged_rows = [
        (1, 1, payload(nov_fec_ini_periodo=start, nov_fec_fin_periodo=end), 1)
        for start, end in periods
    ]
    overlaps_df = overlapping_periods(
        spark,
        write_tables(tmp_path, load_fields=staged_rows, loads=[(1, "a.csv", 1)] * 2),
    )
    assert collect_sorted_rows(overlaps_df) == [
        ("U1", "AJE_POS", date(9999, 12, 30), date.max, 3, 4)
    ]


def test_key_drift_counts_each_key_once_per_object_regardless_of_value(spark, tmp_path):
    json_payloads = [
        '{"CODIGO": 1, "CODIGO": 2, "ID_BEN": null}',
        '{"C\\u004fDIGO": {"PLAN": 1}, "": []}',
        "[]",
    ]
    staged_rows = [
        (1, n, json_payload, 0) for n, json_payload in enumerate(json_payloads)
    ]
    drift_df = payload_key_drift(
        spark,
        write_tables(
            tmp_path, load_fields=staged_rows, loads=[(1, ROSTER_FILE_NAME, 0)]
        ),
    )
    assert collect_sorted_rows(drift_df) == [
        (1, "", "unexpected", 1, 2),
        (1, "COD_TIP_ID_BEN", "missing", 0, 2),
        (1, "ID_BEN", "partial", 1, 2),
    ]


def test_gaps_are_counted_across_block_boundaries(spark, tmp_path):
    line_numbers = [*range(-40, 64), 65, 96, 10**15]
    report_df = staging_integrity(
        spark, write_tables(tmp_path, load_fields=[(1, n) for n in line_numbers])
    )
    assert collect_sorted_rows(report_df, "gap_count", "missing_numbers") == [
        (3, 10**15 + 41 - len(line_numbers))
    ]


def test_unchanged_distribution_has_no_drift(spark, tmp_path):
    start_dates = ["2023-12-01"] * 3 + ["2024-01-01"] * 7 + ["2024-03-01"]
    staged_rows = [
        (1, n, payload(nov_fec_ini_facturacion=start), 1)
        for n, start in enumerate(start_dates)
    ]
    drift_df = monthly_mix_drift(spark, write_tables(tmp_path, load_fields=staged_rows))
    assert collect_sorted_rows(drift_df, "anio", "mes", "psi") == [(2024, 1, 0.0)] * 4


def test_sampling_includes_upper_bound_of_cumulative_amount(spark):
    rows = [(1, n, Decimal(amount)) for n, amount in enumerate([1, 0, -6, 1])]
    lines_df = make_dataframe(
        spark, "load_id bigint, linea bigint, nov_valor_neto decimal(18,6)", rows
    )
    assert collect_sorted_rows(
        sample_by_amount(lines_df, draws=4), "draw_number", "linea"
    ) == [(1, 0), (2, 2), (3, 2), (4, 2)]


def test_distinct_estimates_are_zero_for_month_without_users_or_rejections(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, load_fields=[(1, 1, payload(cod_usuario=""), 1)])
    assert (
        collect_sorted_rows(
            approx_distinct_members(spark, data_dir),
            "users_estimate",
            "rejected_users_estimate",
        )
        == [(0, 0)] * 3
    )


def test_near_matching_skips_expansion_of_oversized_document_numbers(spark, tmp_path):
    staged_rows = [
        (1, 1, payload(ben_id="7" * 2_000_000)),
        (1, 2, payload()),
        (2, 1, make_roster_payload("U1", "TI", "020")),
    ]
    data_dir = write_tables(
        tmp_path, load_fields=staged_rows, loads=[(2, ROSTER_FILE_NAME, 1)]
    )
    assert collect_sorted_rows(identity_near_matches(spark, data_dir)) == [
        ("200", "020", 1, 1, True)
    ]
