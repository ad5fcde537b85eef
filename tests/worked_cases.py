"""Synthetic input rows for each report, with manually calculated expected results.

By default, a line bills 10 days at 100 per day, with a discount of 100 and 19% tax, for a net amount of 1071.
The default billing period is 1 to 10 March 2024.
"""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from math import log10

from cotejo.plans.layout import HEADERS
from tests.builders import VALID_CELLS, payload, make_roster_payload, update


@dataclass(frozen=True)
class Case:
    """Expected output of `query` for the input `tables`, projected to `columns`."""

    query: str
    about: str
    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]


def line(load: int, number: int | None, **overrides: object) -> tuple:
    """Build a staged line, deriving the default `tit_id` from the load and line number to avoid duplicates."""
    return load, number, payload(**{"tit_id": f"{load}-{number}", **overrides}), 1


def make_roster_row(
    load: int, number: int, user_code: str, document_number: str | None
) -> tuple:
    return load, number, make_roster_payload(user_code, "TI", document_number), 1


def load(
    load_id: int, file_name: str = "a.csv", status: int = 1, day: str = "2024-04-01"
) -> tuple:
    return load_id, file_name, status, 7, datetime.fromisoformat(day)


def rosters(*load_ids: int) -> list[tuple]:
    return [load(load_id, "initial_base.csv") for load_id in load_ids]


def make_update_event(
    user_code: str, event_type: str | None, day: str | None, tax_rate: str | None = "19"
) -> tuple:
    return (
        *update(user_code, rate=tax_rate)[:5],
        event_type,
        day and date.fromisoformat(day),
        None,
    )


def make_correction_row(
    number: int,
    action: str,
    day: int,
    payload_json: str | None = None,
    status: int | None = 1,
) -> tuple:
    return number, 1, 1, action, payload_json, status, datetime(2024, 5, day)


def make_upload_rows(*row_overrides: dict[str, str]) -> list[tuple]:
    rows = [HEADERS, *(VALID_CELLS | overrides for overrides in row_overrides)]
    return [(9, number, ";".join(row.values())) for number, row in enumerate(rows)]


INVALID_CELLS = {"nov_dias_cobrados": "-1"}
# 999,999,999,999 squared is 999,999,999,998,000,000,000,001; after the discount of 100 and 19% tax, the net has 25 integer digits.
LARGE_AMOUNT_CELLS = {"nov_dias_cobrados": "9" * 12, "nov_valor_prima_dia": "9" * 12}
LARGE_NET_AMOUNT = Decimal("1189999999997619999999882.19")
LARGE_NET_DIFFERENCE = Decimal("1189999999997619999998811.19")
LARGE_AMOUNT_TABLES = {
    "load_fields": [line(1, 1, **LARGE_AMOUNT_CELLS)],
    "affiliate_updates": [update()],
}

CASES = [
    Case(
        "report_positions",
        "accepted and matched rows come first, ids sort as text and null lines last",
        {
            "load_fields": [
                line(1, 1, tit_id="0", **INVALID_CELLS),
                line(1, 2, tit_id="1", cod_usuario="none"),
                line(1, 3, tit_id="9"),
                line(1, 4, tit_id="10"),
                line(2, None, tit_id="5", cod_usuario="none"),
                line(2, 8, tit_id="5", cod_usuario="none"),
            ],
            "affiliate_updates": [update()] * 2,
        },
        "load_id report_position linea",
        [
            (1, 1, 4),
            (1, 2, 4),
            (1, 3, 3),
            (1, 4, 3),
            (1, 5, 2),
            (1, 6, 1),
            (1, 7, 1),
            (2, 1, 8),
            (2, 2, None),
        ],
    ),
    Case(
        "load_scorecard",
        "every row lands in one class, and one agreeing update is enough",
        {
            "load_fields": [
                line(1, 1),
                line(1, 2, ben_id="other"),
                line(1, 3, cod_usuario="none"),
                line(1, 4, nov_tipo="?"),
                line(1, 5, nov_iva="1,5"),
                (1, 6, payload(), 0),
                (2, 1, "junk", None),
            ],
            "affiliate_updates": [update(), update(rate="5")],
        },
        "*",
        [(1, 6, 1, 0, 1, 3, 1, 1, 1, 1, 0.75), (2, 1, 0, 1, 0, 0, 0, 0, 0, 0, None)],
    ),
    Case(
        "rule_failure_summary",
        "a line counts under each rule, but first and alone under at most one",
        {
            "load_fields": [
                line(1, 1, nov_tipo="?", **INVALID_CELLS),
                line(1, 2, nov_tipo="?", nov_valor_neto=None),
                line(1, 3),
            ]
        },
        "rule_code failing_lines first_failing_lines only_failing_lines declared_net",
        [("R04", 1, 1, 0, 1071), ("R10", 2, 1, 1, 1071)]
        + [
            (f"R{rule_number:02}", 0, 0, 0, 0)
            for rule_number in (1, 2, 3, 5, 6, 7, 8, 9, 11, 12)
        ],
    ),
    Case(
        "rule_cooccurrence",
        "lift is measured against all lines",
        {
            "load_fields": [
                line(1, 1, nov_tipo="?", **INVALID_CELLS),
                line(1, 2, nov_tipo="?"),
                line(1, 3),
                line(2, 1),
            ]
        },
        "*",
        [("R04", "R10", 1, 2, 1, 2.0)],
    ),
    Case(
        "geo_code_crosscheck",
        "a malformed code outranks a missing one",
        {
            "load_fields": [
                line(1, number, ser_dpto=department, ser_ciudad=city)
                for number, (department, city) in enumerate(
                    [
                        ("05", "001"),
                        ("05", "001"),
                        ("05", "002"),
                        ("06", "001"),
                        ("05", None),
                        ("5", None),
                    ]
                )
            ],
            "geo_codes": [("05", "001", "Villa")],
        },
        "*",
        [
            ("05", "001", "known", "Villa", 2, 2),
            ("05", "002", "unknown_city", None, 1, 1),
            ("06", "001", "unknown_department", None, 1, 1),
            ("05", None, "incomplete", None, 1, 1),
            ("5", None, "malformed", None, 1, 0),
        ],
    ),
    Case(
        "sender_quality_trend",
        "the past is six calendar months, pooled, and a load's earliest time counts",
        {
            "load_fields": [
                line(1, 1, **INVALID_CELLS),
                line(2, 1),
                line(2, 2),
                line(2, 3),
                line(3, 1),
                line(4, 1, **INVALID_CELLS),
            ],
            "loads": [load(1, day="2024-01-31"), load(1, day="2024-02-01")]
            + [
                load(2, day="2024-02-01"),
                load(3, day="2024-07-31"),
                load(4, day="2024-08-01"),
            ],
        },
        "upload_month line_count fail_rate prior_fail_rate",
        [
            (date(2024, 1, 1), 1, 1, None),
            (date(2024, 2, 1), 3, 0, 1),
            (date(2024, 7, 1), 1, 0, 0.25),
        ]
        + [(date(2024, 8, 1), 1, 1, 0)],
    ),
    Case(
        "repairable_lines",
        "a repair can rescue a line or make a duplicate of its neighbour",
        {
            "load_fields": [
                line(1, 1, ser_dpto="5", ben_id=None),
                line(1, 2, tit_id="x", nov_tipo="aje_pos"),
                line(1, 3, tit_id="x"),
                line(1, 4),
                make_roster_row(2, 1, "U1", "777"),
            ],
            "loads": rosters(2),
        },
        "linea ser_dpto ben_id repaired verdict_before verdict_after",
        [
            (1, "05", "777", True, "NO OK", "OK"),
            (2, "05", "200", True, "NO OK", "NO OK"),
        ]
        + [(3, "05", "200", False, "OK", "NO OK")],
    ),
    Case(
        "resubmission_diff",
        "spelling and line numbers are no change, but a repeat is",
        {
            "load_fields": [
                *(
                    line(1, 1, tit_id="x", cod_usuario=user_code)
                    for user_code in ("same", "twice", "gone")
                ),
                line(5, 9, tit_id=" x", cod_usuario="same", nov_valor_neto="1.071e3"),
                *(
                    line(5, 1, tit_id="x", cod_usuario=user_code)
                    for user_code in ("twice", "twice", "new")
                ),
            ],
            "loads": [load(1, status=0), load(3, "b.csv"), load(5), load(5)],
        },
        "previous_load_id cod_usuario change_kind lines_before lines_after net_change",
        [
            (1, "twice", "changed", 1, 2, 1071),
            (1, "gone", "removed", 1, 0, -1071),
            (1, "new", "added", 0, 1, 1071),
        ],
    ),
    Case(
        "reversal_matching",
        "a charge is used once, even by an earlier credit, and not at all if its load is withdrawn",
        {
            "load_fields": [
                line(1, number, nov_tipo="AJE_NEG", nov_valor_neto="-1071")
                for number in (None, 5)
            ]
            + [line(2, 3), line(2, 4, nov_valor_neto="1071.01"), line(3, 1)],
            "loads": [load(1), load(1), load(2), load(3, status=0)],
        },
        "linea amount charge_load_id charge_linea",
        [(5, 1071, 2, 3), (None, 1071, None, None)],
    ),
    Case(
        "source_coverage",
        "lines and updates do not multiply each other",
        {
            "load_fields": [line(1, 1, cod_usuario=user_code) for user_code in "AABCa"]
            + [make_roster_row(2, 1, user_code, "1") for user_code in "AC"],
            "loads": rosters(2),
            "affiliate_updates": [
                update(user_code) for user_code in ("A", " A", "A", "B", "D", " ")
            ],
        },
        "*",
        [
            ("A", 2, 3, True, 2142, "both"),
            ("B", 1, 1, False, 1071, "updates_only"),
            ("D", 0, 1, False, 0, "not_billed"),
        ]
        + [("C", 1, 0, True, 1071, "roster_only"), ("a", 1, 0, False, 1071, "unknown")],
    ),
    Case(
        "member_attribute_conflicts",
        "nulls are no value, ties go to the smaller text, and years are apart",
        {
            "load_fields": [
                line(1, 1, tit_id="x", ben_id=document_number)
                for document_number in ("9", "9", "10", "10", "3", None)
            ]
            + [line(1, 2, ser_dpto="99", nov_fec_ini_facturacion="2023-03-01")]
        },
        "*",
        [("U1", 2024, "ben_id", 3, "10", 2, 3)],
    ),
    Case(
        "roster_history",
        "a gap ends nothing, and going back to a document is a new version",
        {
            "load_fields": [
                make_roster_row(load_id, number, "U1", document_number)
                for load_id, number, document_number in [
                    (1, 1, "a"),
                    (3, 1, "a"),
                    (4, 1, "z"),
                    (4, 2, None),
                    (5, 1, "a"),
                ]
            ],
            "loads": rosters(1, 2, 3, 4, 5),
        },
        "from_load_id to_load_id ben_id_base load_count ambiguous",
        [(1, 4, "a", 2, False), (4, 5, None, 1, True), (5, None, "a", 1, False)],
    ),
    Case(
        "asof_roster_crosscheck",
        "a later change of document does not count against a line",
        {
            "load_fields": [
                line(1, 1),
                make_roster_row(2, 1, "U1", "200"),
                line(3, 1),
                make_roster_row(4, 1, "U1", "201"),
                line(5, 1),
            ],
            "loads": rosters(2, 4),
        },
        "load_id roster_load_id document_ok",
        [(1, None, None), (3, 2, True), (5, 4, False)],
    ),
    Case(
        "asof_amount_reconciliation",
        "the period's last day counts, and ties go to the highest signed rate",
        {
            "load_fields": [line(1, 1), line(1, 2, nov_fec_fin_periodo="2024-03-09")]
            + [line(1, 3, nov_fec_fin_periodo="")],
            "affiliate_updates": [
                make_update_event("U1", None, "2024-03-10", tax_rate)
                for tax_rate in ("5", "-19", None)
            ]
            + [
                make_update_event("U1", None, "2024-03-11"),
                make_update_event("U1", None, None),
            ],
        },
        "linea mv_iva_pct calc_nov_valor_neto",
        [(1, 5, 945), (2, None, 900), (3, None, 900)],
    ),
    Case(
        "billing_control_totals",
        "a line counts once, at its lowest and its highest rate, and a null type is a group",
        {
            "load_fields": [line(1, 1), line(1, 2, nov_tipo=None)],
            "affiliate_updates": [update(), update(rate="-5")],
        },
        "*",
        [
            ("type", 2024, 3, "AJE_POS", 1, 1, 1071, 1071, 945, 1071),
            ("type", 2024, 3, None, 1, 0, 1071, 0, 945, 1071),
        ]
        + [
            (*level, None, 2, 1, 2142, 1071, 1890, 2142)
            for level in [("month", 2024, 3), ("year", 2024, None), ("all", None, None)]
        ],
    ),
    Case(
        "discrepancy_causes",
        "the first wrong stage gets the first cause that fits",
        {
            "load_fields": [
                line(1, 0),
                line(1, 1, nov_valor_prorrateo=None, nov_iva="5"),
                line(1, 2, nov_valor_neto="1071.5"),
                line(1, 3, nov_valor_neto="-1071"),
                line(1, 4, nov_valor_con_dcto="1100"),
                line(1, 5, cod_usuario="none"),
                line(1, 6, nov_iva="190"),
                line(1, 7, nov_valor_neto="1071.51"),
            ],
            "affiliate_updates": [update()],
        },
        "linea first_stage cause",
        [
            (1, "gross", "missing"),
            (2, "net", "rounding"),
            (3, "net", "sign"),
            (4, "discounted", "discount_sign"),
        ]
        + [(5, "tax", "no_rate"), (6, "tax", "tax_on_gross"), (7, "net", "other")],
    ),
    Case(
        "premium_outliers",
        "the lower median counts, six deviations exactly pass, and small groups are skipped",
        {
            "load_fields": [
                line(1, 1, nov_valor_prima_dia=premium)
                for premium in [100] * 9 + [102] * 8 + [112, 113, 87]
            ]
            + [
                line(1, 1, nov_grupo_etario="few", nov_valor_prima_dia=premium)
                for premium in [1] * 18 + [999]
            ]
        },
        "nov_valor_prima_dia median_premium median_deviation",
        [(113, 100, 2), (87, 100, 2)],
    ),
    Case(
        "frequent_failing_holders",
        "the share is of rejected lines that name a policyholder",
        {
            "load_fields": [line(1, 1, tit_id="many")] * 995
            + [line(1, 2, tit_id="some")] * 4
            + [line(1, 3, **INVALID_CELLS), line(1, 4, tit_id=None), line(1, 5)]
        },
        "tit_id lines_estimate total_lines",
        [("many", 995, 1000), ("some", 4, 1000)],
    ),
    Case(
        "duplicate_groups",
        "dependants collide, but null keys and other loads do not",
        {
            "load_fields": [
                line(1, 7, tit_id="x"),
                line(1, 3, tit_id=" x", ben_id="2"),
                line(2, 1, tit_id="x"),
            ]
            + [
                line(1, None, tit_id="x", ben_id=None),
                line(1, 1, tit_id="X"),
                *[line(1, 2, tit_id=None)] * 2,
            ]
        },
        "load_id tit_id cnt_duplicados beneficiary_count first_linea last_linea",
        [(1, "x", 3, 2, 3, 7)],
    ),
    Case(
        "cross_load_duplicates",
        "what the first active load billed is not billed again",
        {
            "load_fields": [line(load_id, 1, tit_id="x") for load_id in (1, 2, 2, 3, 3)]
            + [line(4, 1, tit_id="x", nov_valor_neto=None), line(4, 2), line(4, 2)],
            "loads": [load(1, status=0), load(2), load(3), load(3), load(4)],
        },
        "tit_id load_count line_count first_load_id last_load_id rebilled_net",
        [("x", 3, 5, 2, 4, 2142)],
    ),
    Case(
        "update_conflicts",
        "rates count by size, null as zero, and half a document is none",
        {
            "load_fields": [line(1, 1), line(1, 2)],
            "affiliate_updates": [
                update(),
                update(rate="-19", number=" 200"),
                update(rate=None, number=None),
            ]
            + [
                update(rate="0"),
                update("once"),
                update("twice", kind=""),
                update("twice", kind=""),
            ],
        },
        "*",
        [("U1", 4, 2, 1, 2, 6), ("twice", 2, 1, 0, 0, 0)],
    ),
    Case(
        "top_discrepancies",
        "the nearest net counts, however large the gap, and a cent is no gap",
        {
            "load_fields": [
                line(1, number, nov_valor_neto="950") for number in (None, 2)
            ]
            + [
                line(1, 3, nov_valor_neto="945.01"),
                line(1, 4, **INVALID_CELLS),
                line(1, 5, **LARGE_AMOUNT_CELLS, cod_usuario="U2"),
            ],
            "affiliate_updates": [update(), update(rate="5"), update("U2")],
        },
        "gap_rank linea net_gap",
        [(1, 5, LARGE_NET_DIFFERENCE), (2, 2, 5), (3, None, 5)],
    ),
    Case(
        "amount_reconciliation",
        "a huge net is whole",
        LARGE_AMOUNT_TABLES,
        "calc_nov_valor_neto",
        [(LARGE_NET_AMOUNT,)],
    ),
    Case(
        "audit_report",
        "a huge net is null",
        LARGE_AMOUNT_TABLES,
        "calc_nov_valor_neto aud_arch_ok_13",
        [(None, False)],
    ),
    Case(
        "billing_control_totals",
        "a huge net is summed",
        LARGE_AMOUNT_TABLES,
        "recomputed_net_low",
        [(LARGE_NET_AMOUNT,)] * 4,
    ),
    Case(
        "approx_amount_quantiles",
        "a huge error is a value",
        LARGE_AMOUNT_TABLES,
        "estimate",
        [(1071,), (LARGE_NET_DIFFERENCE,)] * 6,
    ),
    Case(
        "billed_after_withdrawal",
        "a withdrawal counts from the next day, and a second one does not hide the first",
        {
            "load_fields": [
                line(1, 1, cod_usuario=user_code)
                for user_code in ("twice", "today", "back", "both", "eve")
            ],
            "loads": [load(1)],
            "affiliate_updates": [
                *(
                    make_update_event(user_code, "RET", "2024-01-01")
                    for user_code in ("twice", "both")
                ),
                *(
                    make_update_event(user_code, "RET", "2024-02-29")
                    for user_code in ("back", "eve")
                ),
                *(
                    make_update_event(user_code, "RET", "2024-03-01")
                    for user_code in ("twice", "today")
                ),
                make_update_event("back", "INGRESO", "2024-03-01"),
                make_update_event("both", "INGRESO", "2024-01-01"),
            ],
        },
        "cod_usuario withdrawn_on",
        [("twice", date(2024, 1, 1)), ("eve", date(2024, 2, 29))],
    ),
    Case(
        "billing_age",
        "a band includes its limit",
        {
            "load_fields": [
                line(1, 1, nov_fec_fin_periodo=period_end)
                for period_end in (
                    "2024-04-02",
                    "2024-03-10",
                    "2024-03-02",
                    "2024-03-01",
                    "2023-04-01",
                    None,
                )
            ],
            "loads": [load(1), load(1)],
        },
        "age_in_days line_count declared_net oldest_days",
        [
            ("up to 0", 1, 1071, -1),
            ("up to 30", 2, 2142, 30),
            ("up to 90", 1, 1071, 31),
            ("over 365", 1, 1071, 366),
        ]
        + [("unknown", 1, 1071, None)],
    ),
    Case(
        "leading_digit_screen",
        "signs and leading zeros are passed over, and zero has no digit",
        {
            "load_fields": [
                line(1, 1, nov_valor_neto=net_amount)
                for net_amount in ["-0.09", "950"] * 25 + ["0", None]
            ],
            "loads": [load(1)],
        },
        "*",
        [(7, 50, round(2 * (1 - log10(10 / 9)) / 9, 9), 9)],
    ),
    Case(
        "rejection_backlog",
        "the newest active load decides",
        {
            "load_fields": [
                line(1, 1, tit_id="open"),
                *[line(2, 1, tit_id="open")] * 2,
                line(3, 1, tit_id="open"),
            ]
            + [
                line(1, 2, tit_id="mended", **INVALID_CELLS),
                line(2, 2, tit_id="mended"),
            ],
            "loads": [load(1), load(2), load(3, status=0)],
        },
        "tit_id last_load_id accepted_load_id rejected_loads open_lines open_net",
        [("open", 2, 1, 1, 2, 2142)],
    ),
    Case(
        "review_agreement",
        "only marks of 0 and 1 on a line that is alone under its number count",
        {
            "load_fields": [
                line(1, 1),
                line(1, 2, **INVALID_CELLS),
                line(1, 3),
                line(1, 3),
            ],
            "line_reviews": [
                (1, 1, 1, 9),
                (2, 1, 1, 0),
                (3, 1, 2, 1),
                (4, 1, 2, 0),
                (5, 1, 3, 1),
            ],
        },
        "*",
        [("OK", 1, 0, 0.0), ("R04", 2, 1, 0.5)],
    ),
    Case(
        "normalize_updates",
        "no row is dropped",
        {"affiliate_updates": [update(" U1 "), update(" "), update(None)]},
        "cod_usuario",
        [("U1",), (None,), (None,)],
    ),
    Case(
        "unreadable_cells",
        "an unquoted number of any length is a cell",
        {
            "load_fields": [
                (1, 1, payload(nov_dias_cobrados="N").replace('"N"', "7" * 1200), 1)
            ]
        },
        "field_name raw_text",
        [("nov_dias_cobrados", "7" * 1200)],
    ),
    Case(
        "unbilled_updates",
        "both ends of a period cover, and a reversed one covers nothing",
        {
            "load_fields": [
                line(1, 1),
                line(1, 2, nov_fec_ini_periodo="2024-03-12"),
                line(2, 1, cod_usuario="U2"),
            ]
            + [line(1, 3, nov_fec_fin_periodo="2024-03-11")] * 2,
            "loads": [load(1), load(1), load(2, status=0)],
            "affiliate_updates": [
                make_update_event("U1", None, f"2024-03-{day}")
                for day in ("01", "10", "11", "11", "11")
            ]
            + [
                make_update_event("U2", "RET", "2024-03-05"),
                make_update_event("U2", "RET", None),
            ],
        },
        "*",
        [("U1", None, date(2024, 3, 11), 3, 2), ("U2", "RET", date(2024, 3, 5), 1, 0)],
    ),
    Case(
        "retract_withdrawn_loads",
        "the newest accepted line comes back, and a load that is also active is not withdrawn",
        {
            "load_fields": [
                line(1, 1, tit_id="x", nov_valor_neto="71"),
                line(2, 1, tit_id="x", **INVALID_CELLS),
                line(2, 2),
            ]
            + [line(3, 1, tit_id="x"), line(3, 2, tit_id="y"), line(4, 1, tit_id="y")],
            "loads": [
                load(1),
                load(2),
                load(2, status=0),
                load(3, status=0),
                load(3, status=0),
                load(4, status=2),
            ],
        },
        "tit_id change_kind withdrawn_load_id restored_load_id net_change",
        [("x", "restored", 3, 1, -1000), ("y", "removed", 3, None, -1071)],
    ),
    Case(
        "correction_audit_trail",
        "corrections follow their times, repadding is no change and a deletion empties the line",
        {
            "load_fields": [
                (1, 1, '{"Valor IVA": "1.0"}', 0),
                (1, 1, '{"Valor IVA": "0"}', 1),
            ],
            "line_corrections": [
                make_correction_row(4, "U", 1, '{"Valor IVA": " 1.0"}')
            ]
            * 2
            + [
                make_correction_row(3, "U", 2, '{"Valor IVA": 1.00}'),
                make_correction_row(2, "?", 3),
                make_correction_row(1, "D", 4, payload()),
            ],
        },
        "correction_id field_name old_text new_text",
        [(4, "estado", "0", "1"), (3, "nov_iva", "1.0", "1.00")]
        + [(1, "nov_iva", "1.00", None), (1, "estado", "1", None)],
    ),
    Case(
        "audit_uploaded_files",
        "day-first dates and half a unit pass, and neither staged nor unreadable lines are duplicates",
        {
            "upload_lines": make_upload_rows(
                {
                    "nov_fec_ini_periodo": "5/03/2024",
                    "nov_valor_prorrateo": "1000.5",
                    "nov_valor_con_dcto": "900.51",
                },
                {"nov_fec_ini_periodo": "03/13/2024"},
            )
            * 2,
            "load_fields": [(9, 5, payload(), 1)],
        },
        "linea nov_fec_ini_periodo aud_arch_ok_9 aud_arch_ok_11 cnt_duplicados",
        [(1, date(2024, 3, 5), True, False, 1)],
    ),
]
