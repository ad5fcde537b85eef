"""Generate small synthetic input tables with a high rate of edge cases.

Values have low cardinality, so key collisions and ties are frequent, and the data is skewed towards one
load, user and file name. The malformed cells and payloads are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from cotejo.plans.layout import ADJUSTMENT_TYPES, HEADERS, ROSTER_FILE_NAME
from tests.builders import (
    ABSENT,
    VALID_CELLS,
    payload,
    make_roster_payload,
    write_tables,
)

ADJUSTMENT_LOADS = [1, 1, 1, 1, -4, 2, 3, 40_000, 40_001, 70_000, 70_001, 5_000_000_000]
ROSTER_LOADS = list(range(100, 130))
USERS = ["0"] * 15 + [f"U{n}" for n in range(30)]
DOCUMENTS = [
    "12",
    "21",
    "123",
    "132",
    "1234",
    "124",
    "13",
    "1é3",
    "９9",
    "99",
    "777",
    "77",
    "a77",
]

EDGE_CASE_VALUES = {
    "text": [ABSENT, None, "", "  ", " x ", "x\t", "aje_pos", "5", "05\n", "０５", 7],
    "number": [
        ABSENT,
        None,
        "",
        " 0 ",
        "-1",
        "1.005",
        "+2.5E+1",
        ".5",
        3,
        "1,5",
        "NaN",
        "1e13",
    ],
    "date": [
        ABSENT,
        None,
        " ",
        "2024/3/5",
        "20240229",
        "2024-4-1 23:59:59",
        "2025-12-31",
        "2023-02-29",
        "1/3/2024",
    ],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"end"',
    "{}",
    '{"TOTAL": 3}',
    payload()[:-20],
    payload() + " and more",
]


def _get_field_type(name: str) -> str:
    if name.startswith("nov_fec"):
        return "date"
    return (
        "number"
        if name.startswith(("nov_dias", "nov_valor", "nov_desc", "nov_iva"))
        else "text"
    )


def _generate_document_number(rng: random.Random, user: str) -> str:
    return (
        rng.choice(DOCUMENTS)
        if user in ("0", "U1", "U2") or rng.random() < 0.01
        else f"{user}-doc"
    )


def _generate_adjustment_payload(rng: random.Random) -> str:
    user = rng.choice(USERS)
    days = rng.choice([5, 5, 10])
    premium = Decimal(rng.choice([100] * 6 + [101, 99, 3000]))
    gross = days * premium
    discount = rng.choice([0, 0, -50])
    discounted = gross + rng.choice([discount] * 9 + [-discount])
    tax = rng.choice([discounted] * 9 + [gross]) * rng.choice([0, 5, 19, 19]) / 100
    period_start = date(2024, 3, rng.choice([1, 1, 4, 6, 20]))
    billing_start = rng.choice(
        [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)]
    )
    cells = {
        "tit_id": rng.choice(
            [9, rng.randrange(90), rng.randrange(90), rng.randrange(90)]
        ),
        "ben_tipo_id": rng.choice(["TI", "TI", "TI", "CC"]),
        "ben_id": _generate_document_number(rng, user),
        "nov_grupo_etario": rng.choice(["0-17", "0-17", "75+"]),
        "nov_tipo": rng.choice(ADJUSTMENT_TYPES),
        "nov_dias_cobrados": days,
        "nov_valor_prima_dia": premium,
        "nov_valor_prorrateo": rng.choice(
            [gross] * 20 + [-gross, gross + Decimal("0.5")]
        ),
        "nov_descuento": discount,
        "nov_valor_con_dcto": discounted,
        "nov_iva": tax,
        "nov_valor_neto": discounted
        + tax
        + Decimal(rng.choice(["0"] * 9 + ["0.01", "0.011"])),
        "nov_fec_ini_periodo": period_start,
        "nov_fec_fin_periodo": period_start + timedelta(days - 1),
        "nov_fec_ini_facturacion": billing_start,
        "nov_fec_fin_facturacion": billing_start + timedelta(27),
        "cod_usuario": user,
        "ser_dpto": rng.choice(["05", "05", "06"]),
        "ser_ciudad": rng.choice(["001", "001", "002"]),
    }
    cells = {name: str(cell) for name, cell in cells.items()}
    for name in rng.sample(list(HEADERS), rng.choice([0, 0, 0, 1, 3])):
        cells[name] = rng.choice(EDGE_CASE_VALUES[_get_field_type(name)])
    return payload(**cells)


def _staged(rng: random.Random) -> list[tuple]:
    def make_row(load_id: int | None, text: str | None) -> tuple:
        return (
            load_id,
            rng.choice([None] + [rng.randrange(-3, 400)] * 20),
            text,
            rng.choice([1] * 12 + [None, None, 0, 2]),
        )

    rows = [
        make_row(rng.choice(ADJUSTMENT_LOADS), _generate_adjustment_payload(rng))
        for _ in range(700)
    ]
    rows += [
        make_row(load_id, text)
        for load_id in (1, 2, None)
        for text in [*MALFORMED_PAYLOADS, payload(**HEADERS), payload()]
    ]
    rows.append((3, 0, payload(**HEADERS | {"cod_usuario": " Código de usuario"}), 1))
    rows += [(1, 7, payload(), 1)] * 40 + rng.sample(rows, 30)
    source_lines = [line for line in rows if line[0] == 2]
    for load_id, copied_lines in (
        (80, source_lines),
        (81, source_lines),
        (82, source_lines[4:]),
        (83, source_lines[25:]),
    ):
        rows += [(load_id, *line[1:]) for line in copied_lines]
    for _ in range(200):
        user = rng.choice([*USERS[:35], " U3 ", "CODIGO", "", None])
        document = rng.choice(["TI", "TI", "TI", "CC", " "]), rng.choice(
            [_generate_document_number(rng, user)] * 5 + [None]
        )
        rows.append(
            (
                rng.choice(ROSTER_LOADS),
                rng.choice([None, 1, 2]),
                make_roster_payload(user, *document),
                0,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_loads(rng: random.Random) -> list[tuple]:
    def make_row(load_id: int | None, file_name: str | None) -> tuple:
        uploaded_at = datetime(
            2024, rng.randrange(1, 13), rng.choice([1, 28]), rng.choice([0, 23])
        )
        status = rng.choice([1, 1, 1, 1, 1, 0, None])
        return (
            load_id,
            file_name,
            status,
            rng.choice([1, 1, 2, None]),
            rng.choice([uploaded_at] * 9 + [None]),
        )

    file_names = ["a.csv"] * 5 + ["b.csv", None]
    rows = [
        make_row(load_id, rng.choice(file_names))
        for load_id in [*ADJUSTMENT_LOADS[:-1], *range(80, 90), None]
    ]
    rows += [
        make_row(load_id, rng.choice([ROSTER_FILE_NAME] * 9 + ["Initial_Base.csv"]))
        for load_id in ROSTER_LOADS
    ]
    return (
        rows
        + rng.sample(rows, 5)
        + [make_row(*row[:2]) for row in rng.sample(rows, 12)]
    )


def _generate_updates(rng: random.Random) -> list[tuple]:
    rows = []
    for user in rng.choices(
        [*USERS[8:38], " U4", "u5", "", None, "never billed"], k=80
    ):
        rate = rng.choice(["19", "19", "-19", "5", "0", "4.995", None])
        rows.append(
            (
                user,
                rng.choice(["TI", "TI", " CC", "", None]),
                rng.choice([_generate_document_number(rng, user)] * 3 + [" ", None]),
                rng.choice([5, 10, None]),
                rate and Decimal(rate),
                rng.choice(["INGRESO", "RET", "RET", None]),
                rng.choice(
                    [
                        date(2024, 1, 1),
                        date(2024, 3, 4),
                        date(2024, 3, 5),
                        date(2024, 3, 10),
                        None,
                    ]
                ),
                rng.choice([" made up ", None]),
            )
        )
    return rows + rng.sample(rows, 8)


def _generate_corrections(rng: random.Random, staged_rows: list[tuple]) -> list[tuple]:
    line_keys = rng.sample(
        [line[:2] for line in staged_rows if None not in line[:2]], 40
    ) + [(1, 7), (2, 999), (999, 1)]
    rows = []
    for correction_id, line_key in enumerate(
        rng.choices(line_keys, k=90) + [(1, 7)] * 15
    ):
        action = rng.choice(["U", "U", "U", "D", "D", "u", None])
        values = (
            (None, None)
            if action == "D"
            else (
                rng.choice([_generate_adjustment_payload(rng)] * 9 + [None]),
                rng.choice([1, None]),
            )
        )
        rows.append(
            (
                correction_id,
                *line_key,
                action,
                *values,
                datetime(2024, 5, rng.choice([1, 2])),
            )
        )
    return rows + rng.sample(rows, 20)


def _generate_uploads() -> list[tuple]:
    lines_by_load = {
        1: [
            '\ufeffa;"b;c";a;A',
            *["1;2;3;4"] * 20,
            '"x ""y""";, ;;""',
            "1;2;3",
            '1;2;"3;4',
            '1;2;3";4',
            "",
            None,
        ],
        2: ['"only"', "one;cell", " ", '"two\nlines"', "a,b", '"a"b'],
        3: ['broken,"header', "1,2"],
        4: ["\ufeff", "x"],
        5: [
            ";".join(cells.values())
            for cells in (HEADERS, VALID_CELLS, VALID_CELLS | {"nov_iva": "1,5"})
        ],
        40_000: [",ñ", ",", "\\,é😀", "\ufeff,ñ"],
    }
    rows = [
        (load_id, line_number, text)
        for load_id, lines in lines_by_load.items()
        for line_number, text in enumerate(lines, start=5)
    ]
    return rows + rows[::3]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    staged_rows = _staged(rng)
    staged_rows += [
        (90, line_number, payload(tit_id=str(line_number), nov_iva="171.5"), 1)
        for line_number in range(12)
    ]
    tolerances = [None, Decimal(0), Decimal("0.5"), Decimal(-1)]
    audit_load_ids = [1, 2, 100, 7, None, *[90] * 12]
    return write_tables(
        output_dir,
        load_fields=staged_rows,
        loads=_generate_loads(rng),
        affiliate_updates=_generate_updates(rng),
        audit_requests=[
            (n, load_id, tolerances[n % 4], None)
            for n, load_id in enumerate(audit_load_ids)
        ],
        upload_lines=_generate_uploads(),
        line_corrections=_generate_corrections(rng, staged_rows),
        line_reviews=[
            (n, *line[:2], rng.randrange(2))
            for n, line in enumerate(staged_rows)
            if None not in line[:2]
        ],
        geo_codes=[("05", "001", "Villa Inventada"), ("07", "002", "Puerto Ficticio")],
        rule_catalog=[
            ("user_required", "required", ["cod_usuario", "linea"], []),
            ("net_floor", "at_least", ["nov_valor_neto"], ["500"]),
            ("net_above", "above", ["nov_valor_neto"], ["500"]),
            (
                "discount_reduces",
                "ordered",
                ["nov_valor_con_dcto", "nov_valor_prorrateo"],
                [],
            ),
            (
                "not_ahead",
                "ordered",
                ["nov_fec_fin_periodo", "nov_fec_fin_facturacion"],
                [],
            ),
            ("child", "one_of", ["ben_tipo_id"], ["TI", "RC"]),
            ("department", "matches", ["ser_dpto"], ["05|5"]),
            ("user_once", "unique", ["cod_usuario", "mes"], []),
            ("number_once", "unique", ["load_id", "linea"], []),
            ("unknown_field", "required", ["cod_plan"], []),
        ],
    )
