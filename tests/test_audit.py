"""Audit tests with hand-computed results. Each case starts from one valid line and one matching affiliate update."""

from dataclasses import dataclass, field
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from cotejo.plans.amounts import FLAG_COLUMNS
from cotejo.plans.layout import HEADERS, NO_OK, OK, ROSTER_FILE_NAME, VERDICT
from cotejo.plans.lines import materialize_lines, unreadable_cells
from cotejo.plans.members import IDENTITY_FLAG, MATCHED, MemberSources
from cotejo.plans.report import (
    ORDER_COLUMNS,
    audit_load,
    audit_report,
    build_report_rows,
)
from cotejo.steps.judging import order_report
from tests.builders import (
    ABSENT,
    VALID_CELLS,
    make_dataframe,
    payload,
    make_roster_payload,
    collect_sorted_rows,
    update,
    write_tables,
)


@dataclass
class Case:
    """An audit test case. `rosters` lists loads oldest first, as (catalog status, user's ID numbers in line order)."""

    expected: list[dict]
    lines: list[dict] = field(default_factory=lambda: [{}])
    status: int | None = 1
    updates: list[dict] = field(default_factory=lambda: [{}])
    rosters: list[tuple[int | None, list[str]]] = field(default_factory=list)


def make_failed_rules_case(rule_codes: str, **cells) -> Case:
    return Case(
        [{"failed_rules": rule_codes, VERDICT: NO_OK if rule_codes else OK}], [cells]
    )


def make_flags(*values: bool) -> dict:
    return dict(zip(FLAG_COLUMNS, values))


EXPECTED_VALID_ROW = {
    VERDICT: OK,
    "cnt_duplicados": 1,
    MATCHED: 1,
    IDENTITY_FLAG: True,
    **make_flags(True, True, True, True),
}
PADDED_CELLS = {
    name: f"  {cell} " for name, cell in VALID_CELLS.items() if name != "cod_usuario"
}
BLANK_AMOUNT_CELLS = dict.fromkeys(
    ["nov_valor_prorrateo", "nov_valor_con_dcto", "nov_iva", "nov_valor_neto"], ""
)

CASES = {
    "valid line": Case([EXPECTED_VALID_ROW]),
    "line without status": Case([EXPECTED_VALID_ROW], status=None),
    "withdrawn line": Case([], status=0),
    "header": Case([], [HEADERS]),
    "no user cell": Case([], [{"cod_usuario": ABSENT}, {"cod_usuario": None}]),
    "blank user": Case(
        [{VERDICT: OK, MATCHED: 0, **make_flags(True, True, False, False)}],
        [{"cod_usuario": " "}],
    ),
    "padded cells": Case([EXPECTED_VALID_ROW], [PADDED_CELLS]),
    "twins without holder": Case(
        [{"failed_rules": "R01", "cnt_duplicados": 0}] * 2, [{"tit_id": ""}] * 2
    ),
    "no beneficiary": Case(
        [{"failed_rules": "R02", "ben_id_cross": "200", IDENTITY_FLAG: False}],
        [{"ben_id": ""}],
    ),
    "no age band": make_failed_rules_case("R03", nov_grupo_etario=""),
    "no type": make_failed_rules_case("R03", nov_tipo=ABSENT),
    "negative days": make_failed_rules_case("R04", nov_dias_cobrados="-1"),
    "no days": make_failed_rules_case("R04", nov_dias_cobrados=""),
    "zero days": make_failed_rules_case("", nov_dias_cobrados="0"),
    "zero premium": make_failed_rules_case("R05", nov_valor_prima_dia="0"),
    "tiny premium": make_failed_rules_case("", nov_valor_prima_dia="0.000001"),
    "no period end": make_failed_rules_case("R06", nov_fec_fin_periodo=""),
    "no billing start": Case(
        [{"failed_rules": "R07", "anio": None, "cnt_duplicados": 0}],
        [{"nov_fec_ini_facturacion": ""}],
    ),
    "swapped period": make_failed_rules_case("R08", nov_fec_fin_periodo="2024-02-29"),
    "period of one day": make_failed_rules_case("", nov_fec_fin_periodo="2024-03-01"),
    "period over the whole calendar": make_failed_rules_case(
        "", nov_fec_ini_periodo="0001-01-01", nov_fec_fin_periodo="9999-12-31"
    ),
    "swapped billing": make_failed_rules_case(
        "R09", nov_fec_fin_facturacion="2024-02-29"
    ),
    "type in lower case": make_failed_rules_case("R10", nov_tipo="aje_pos"),
    "department with newline": make_failed_rules_case("R11", ser_dpto="05\n"),
    "short city without department": make_failed_rules_case(
        "R11", ser_dpto="", ser_ciudad="1"
    ),
    "no place": make_failed_rules_case("", ser_dpto="", ser_ciudad=""),
    "two dependants": Case(
        [{"failed_rules": "R12", "cnt_duplicados": 2}, {"failed_rules": "R04,R12"}],
        [{}, {"ben_id": "201", "cod_usuario": "other", "nov_dias_cobrados": "-1"}],
    ),
    "two months": Case(
        [EXPECTED_VALID_ROW] * 2, [{}, {"nov_fec_ini_facturacion": "2024-02-01"}]
    ),
    "net at the tolerance": Case([EXPECTED_VALID_ROW], [{"nov_valor_neto": "1071.01"}]),
    "net past the tolerance": Case(
        [make_flags(True, True, True, False)], [{"nov_valor_neto": "1071.011"}]
    ),
    "nothing declared": Case(
        [{VERDICT: OK, **make_flags(False, False, False, False)}], [BLANK_AMOUNT_CELLS]
    ),
    "net of 25 digits": Case(
        [
            {
                "calc_nov_valor_neto": Decimal("1189999999997619999999882.19"),
                **make_flags(False, False, False, False),
            }
        ],
        [{"nov_dias_cobrados": "9" * 12, "nov_valor_prima_dia": "9" * 12}],
    ),
    "two updates": Case(
        [{"calc_nov_iva": 45, "cnt_duplicados": 1}, {"calc_nov_iva": 171}],
        updates=[{}, {"rate": "5"}],
    ),
    "no update": Case(
        [{MATCHED: 0, "calc_nov_iva": 0, IDENTITY_FLAG: True}], updates=[]
    ),
    "type from update, number from roster": Case(
        [{"ben_tipo_id_cross": "TI", "ben_id_cross": "300", IDENTITY_FLAG: False}],
        updates=[{"number": " "}],
        rosters=[(1, ["300"])],
    ),
    "newest roster": Case(
        [{"ben_id_cross": "300", MATCHED: 0}],
        updates=[],
        rosters=[(1, ["400"]), (1, ["300"])],
    ),
    "blank in newest roster": Case(
        [{"ben_id_cross": "200"}], updates=[], rosters=[(1, ["300"]), (1, [""])]
    ),
    "twice in one roster": Case(
        [{"ben_id_cross": "300"}], updates=[], rosters=[(1, ["400", "300"])]
    ),
    "inactive rosters": Case(
        [{"ben_id_cross": "200"}], updates=[], rosters=[(0, ["300"]), (None, ["400"])]
    ),
}


@pytest.fixture(scope="module")
def reports(spark) -> dict[str, list[dict]]:
    """Audit all cases in a single run, giving each case its own load and user."""
    staged, loads, updates = [], [], []
    for load_id, (user, case) in enumerate(CASES.items()):
        staged += [
            (load_id, n, payload(**{"cod_usuario": user} | line), case.status)
            for n, line in enumerate(case.lines)
        ]
        updates += [update(f" {user}", **overrides) for overrides in case.updates]
        for status, id_numbers in case.rosters:
            roster_load_id = 1000 + len(loads)
            loads.append((roster_load_id, ROSTER_FILE_NAME, status))
            staged += [
                (roster_load_id, n, make_roster_payload(user, "RC", id_number), 0)
                for n, id_number in enumerate(id_numbers)
            ]
    staged = make_dataframe(spark, "load_fields", staged)
    members = MemberSources.from_tables(
        staged,
        make_dataframe(spark, "loads", loads),
        make_dataframe(spark, "affiliate_updates", updates),
    )
    rows = (
        build_report_rows(materialize_lines(staged), members)
        .orderBy("linea", "mv_iva_pct")
        .collect()
    )
    return {
        name: [row.asDict() for row in rows if row.load_id == load_id]
        for load_id, name in enumerate(CASES)
    }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(name, reports):
    expected = CASES[name].expected
    assert len(reports[name]) == len(expected)
    assert [
        {column: row[column] for column in expected_row}
        for row, expected_row in zip(reports[name], expected)
    ] == expected


def test_report_order(either, tmp_path):
    lines = [
        {"tit_id": "9"},
        {"tit_id": ""},
        {"tit_id": "8", "nov_valor_prima_dia": "0"},
        {"tit_id": "0", "cod_usuario": "unknown"},
        {"tit_id": "a"},
        {"tit_id": "Z"},
        {"tit_id": "10"},
        {"tit_id": "z", "nov_fec_ini_facturacion": "2023-12-01"},
    ]
    staged = [
        (1, line_number, payload(**cells), 1) for line_number, cells in enumerate(lines)
    ]
    report_df = audit_report(
        either, write_tables(tmp_path, load_fields=staged, affiliate_updates=[update()])
    )
    assert len(report_df.columns) == 43
    assert [row.tit_id for row in report_df.collect()] == [
        "z",
        "10",
        "9",
        "Z",
        "a",
        "0",
        "8",
        None,
    ]


def test_report_is_sorted_across_all_loads(strained, awkward):
    columns = ["load_id", *ORDER_COLUMNS]
    actual = order_report(strained, awkward.data_dir).toArrow().select(columns)
    assert (
        actual.to_pylist() == awkward.table("order_report").select(columns).to_pylist()
    )


def test_load_id_and_tolerance_are_configurable(spark, tmp_path):
    staged = [(1, 1, payload(), 1), (2, 1, payload(nov_valor_neto="1072"), 1)]
    data_dir = write_tables(tmp_path, load_fields=staged, affiliate_updates=[update()])
    assert collect_sorted_rows(
        audit_report(spark, data_dir, 2, Decimal(1)), "load_id", "aud_arch_ok_13"
    ) == [(2, True)]


def test_external_inputs_are_cast_to_expected_schema(spark):
    staged_df = make_dataframe(
        spark,
        "load_id int, linea int, valor string, estado smallint",
        [(1, 1, payload(), 1)],
    )
    loads_df = make_dataframe(
        spark, "load_id int, nombre_archivo string, estado smallint", []
    )
    updates_df = make_dataframe(spark, "affiliate_updates", [update()]).withColumn(
        "iva", lit(4.995)
    )
    report_df = audit_load(
        staged_df, MemberSources.from_tables(staged_df, loads_df, updates_df), load_id=1
    )
    assert collect_sorted_rows(report_df, "mv_iva_pct", "calc_nov_iva") == [
        (Decimal("4.995"), Decimal("44.96"))
    ]


def test_malformed_line_fails_run_only_when_audited(spark, tmp_path):
    malformed = payload(nov_dias_cobrados="1,5")
    padded_header = payload(**HEADERS | {"cod_usuario": "Código de usuario "})
    staged = [
        (1, 1, payload(), 1),
        (1, 2, malformed, 0),
        (2, 7, malformed, 1),
        (3, 1, padded_header, 1),
    ]
    data_dir = write_tables(tmp_path, load_fields=staged)
    assert audit_report(spark, data_dir, 1).count() == 1
    with pytest.raises(SparkRuntimeException, match="Line 7 of load 2"):
        audit_report(spark, data_dir, 2)
    assert collect_sorted_rows(
        unreadable_cells(spark, data_dir).groupBy("load_id").count()
    ) == [(2, 1), (3, 11)]
