"""Tests for cell parsing. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cotejo.functions.cells import clean, to_date, to_number
from cotejo.functions.delimited import split_cells
from cotejo.functions.keys import composite_key
from cotejo.functions.payloads import may_have_key
from cotejo.functions.shapes import magnitude, text_shape
from cotejo.operators.extract import Field, Kind, with_cells, with_entries
from tests.builders import make_dataframe


def evaluate_with_codegen(spark, column_fn, texts) -> dict:
    """Map each text to its result, forcing a shuffle so that generated code evaluates it instead of the optimizer."""
    df = make_dataframe(spark, "text string", [(text,) for text in texts]).repartition(
        2
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_clean_strips_only_spaces(spark):
    cases = {
        "  a b ": "a b",
        "": None,
        "   ": None,
        None: None,
        "\ta\n": "\ta\n",
        "\xa0a ": "\xa0a",
    }
    assert evaluate_with_codegen(spark, clean, cases) == cases


def test_to_number_parses_exact_decimals(spark):
    cases = {
        "+1": "1",
        "-.5": "-0.5",
        "5.": "5",
        "2.5E+3": "2500",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049" + "9" * 60: "0",
        "0" * 60 + "7": "7",
        "999999999999.999999": "999999999999.999999",
        "0E+99": "0",
        "1e-99999999999999999999": "0",
        "0." + "0" * 99 + "1e100": "1",
    }
    assert evaluate_with_codegen(spark, to_number, cases) == {
        text: Decimal(value) for text, value in cases.items()
    }


def test_to_number_returns_null_for_invalid_or_out_of_range_input(spark):
    texts = [
        "1,5",
        "$ 1",
        "NaN",
        "Infinity",
        "1\t",
        "1\n",
        "１",
        "-",
        ".",
        "1.2.3",
        "1e",
        "e1",
        "1d",
        "0x10",
        "1_0",
    ]
    texts += [
        "1000000000000",
        "999999999999.9999995",
        "1e12",
        "1e99999999999999999999",
        "9" * 20_000,
    ]
    assert evaluate_with_codegen(spark, to_number, texts) == dict.fromkeys(texts)


def test_to_date_parses_year_first_formats(spark):
    texts = ["2024-03-05", "2024-3-5", "2024-03-05 23:59:59", "2024/3/05", "20240305"]
    cases = dict.fromkeys(texts, date(2024, 3, 5))
    cases |= {
        "0001-01-01": date.min,
        "99991231": date.max,
        "1582-10-10": date(1582, 10, 10),
    }
    assert evaluate_with_codegen(spark, to_date, cases) == cases


def test_to_date_returns_null_for_invalid_input(spark):
    texts = [
        "2024",
        "2024-03",
        "2023-02-29",
        "31/03/2024",
        "0000-01-01",
        "2024-03/05",
        "2024/03/05 00:00:00",
    ]
    texts += [
        "2024-03-05 24:00:00",
        "2024-03-05T00:00:00",
        "2024-03-05 junk",
        "2024-03-05\n",
        "2024035",
        "12024-1-1",
    ]
    assert evaluate_with_codegen(spark, to_date, texts) == dict.fromkeys(texts)


def test_to_date_tries_fallback_formats_in_order(spark):
    cases = {
        "5/03/2024": date(2024, 3, 5),
        "3/31/2024": date(2024, 3, 31),
        "2024/3/5": date(2024, 3, 5),
    }
    cases |= dict.fromkeys(
        [
            "30/02/2024",
            "5/3/24",
            "5/3/0000",
            "5.3.2024",
            "5/3/2024 00:00:00",
            "5/3/2024\n",
        ]
    )
    assert (
        evaluate_with_codegen(
            spark,
            lambda text: to_date(text, ["day/month/year", "month/day/year"]),
            cases,
        )
        == cases
    )
    with pytest.raises(ValueError, match="date form"):
        to_date(lit(""), ["daymonthyear"])


def test_cells_are_extracted_only_from_valid_json_objects(spark):
    cases = {
        ' {"a": " 1"}\n': " 1",
        '{"a": "1", "a": "2"}': "2",
        '{"\\u0061": 7, "A": "x"}': "7",
        '{"a": true}': "true",
        '{"a": [1]}': "[1]",
    }
    null_cases = [
        '{"a": "1", "a": null}',
        '{"A": "1"}',
        '{"b": {"a": "1"}}',
        '[{"a": "1"}]',
        "{'a': '1'}",
        "",
        None,
    ]
    null_cases += [
        '{"a": "1"} more',
        '{"a": "1"},{"a": "2"}]',
        '{"a": "1", "b": "',
        '{"a": "1", "b": NaN}',
        "null",
    ]
    cases |= dict.fromkeys(null_cases)
    df = make_dataframe(spark, "payload string", [(text,) for text in cases])
    assert dict(with_cells(df, "payload", (Field("cell", "a"),)).collect()) == cases


def test_unquoted_decimals_preserve_precision(spark):
    cases = {
        '{"id": 95857275687.0, "n": 1}': ("95857275687.0", "1"),
        '{"x": "a \\" 1.0 \\\\", "y": null, "id":-1.50, "n": "2e-3"}': (
            "-1.50",
            "2e-3",
        ),
        '{"id": "1.0, 2", "n": 123456789012.123456}': ("1.0, 2", "123456789012.123456"),
        '{"n": 1234.00000049999999}': (None, "1234.00000049999999"),
    }
    df = make_dataframe(spark, "payload string", zip(cases)).repartition(2)
    cells_df = with_cells(
        df, "payload", (Field("id", "id"), Field("n", "n", Kind.NUMBER))
    )
    assert {row[0]: row[1:] for row in cells_df.collect()} == cases


def test_payloads_with_injected_terminators_or_malformed_numbers_are_rejected(spark):
    texts = [
        '{"a": "1"},null] junk',
        '{"a": "1"},{"a": "end"}] junk',
        '{"a": 1.0},null]',
        '{"a": "1", 2.5: 1.5}',
    ]
    texts += [
        f'{{"a": "1", "b": 0.5, "c": {number}}}'
        for number in "01 1. .5 1e +1 1.2.3 --1 1-2".split()
    ]
    df = make_dataframe(spark, "payload string", zip(texts)).repartition(2)
    assert dict(
        with_cells(df, "payload", (Field("cell", "a"),)).collect()
    ) == dict.fromkeys(texts)
    assert dict(with_entries(df, "payload", "entries").collect()) == dict.fromkeys(
        texts
    )


def test_values_and_keys_of_any_length_are_preserved(spark):
    long_key = "k\\n" * 30_000
    values = [
        "1.0",
        "1.00",
        "1e999",
        "-0",
        "1E2",
        "9" * 1200,
        '[1.50,{"x":"2.0","y":-0.0}]',
        f'{{"{long_key}":1.10}}',
    ]
    cases = {f'{{"a": {value}}}': [("a", value)] for value in values}
    cases[f'{{"PLAN": {"7" * 1200}, "a": "x"}}'] = [("PLAN", "7" * 1200), ("a", "x")]
    cases[f'{{"{long_key}" : 2.50, "b": null, "a": "\\""}}'] = [
        ("k\n" * 30_000, "2.50"),
        ("b", None),
        ("a", '"'),
    ]
    df = make_dataframe(spark, "payload string", zip(cases)).repartition(2)
    assert dict(with_entries(df, "payload", "entries").collect()) == cases
    nested_json = '{"b": ' + "[" * 2000 + "]" * 2000 + ', "a": "x"}'
    cells_df = with_cells(
        df.union(make_dataframe(spark, "payload string", [(nested_json,)])),
        "payload",
        (Field("cell", "a"),),
    )
    assert dict(cells_df.collect()) == {
        text: entries[-1][1] for text, entries in cases.items()
    } | {nested_json: "x"}


def test_cell_nested_too_deeply_to_serialize_does_not_affect_other_cells(spark):
    df = make_dataframe(
        spark, "payload string", [('{"a": ' + "[" * 1500 + "]" * 1500 + ', "b": "x"}',)]
    ).repartition(2)
    assert (
        with_cells(df, "payload", (Field("a", "a"), Field("b", "b"))).first()["b"]
        == "x"
    )


def test_fuzzed_payloads_match_strict_json_parser(spark):
    def parse_strict(text):
        try:
            record = json.loads(text, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return record.get("a") if isinstance(record, dict) else None

    rng = random.Random(0)
    valid_payloads = [
        '{"a": "1", "b": "x"}',
        '{"b":"y","a":1.50,"c":null}',
        '{"c": "1:2", "a" :\t-0, "b": [2, {"a": 3}]}',
    ]
    texts = {
        '{"a": "1", "b": "cut\n}',
        '{"b": "cut\t, "a": "1"}',
        '{"a": "1", "b": "\\q}',
        '{"a": "1"}, "": null',
    }
    for _ in range(5000):
        text = rng.choice(valid_payloads)
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]":,\\ \n\t0.e-'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    expected = {text: parse_strict(text) for text in texts}
    df = make_dataframe(spark, "payload string", zip(texts)).repartition(2)
    assert (
        dict(
            with_cells(df, "payload", (Field("a", "a"), Field("b", "b")))
            .drop("b")
            .collect()
        )
        == expected
    )
    entries = with_entries(df, "payload", "entries").collect()
    assert {text: dict(pairs or []).get("a") for text, pairs in entries} == expected


def test_key_prefilter_handles_unicode_escapes(spark):
    cases = {
        '{"CODIGO": 1}': True,
        '{"C\\u004FDIGO": 1}': True,
        '{"C\\u00f3digo": 1}': False,
    }
    assert (
        evaluate_with_codegen(spark, lambda text: may_have_key(text, "CODIGO"), cases)
        == cases
    )


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    cases = {}
    for _ in range(200):
        cells = [
            "".join(rng.choices('a;," \n\\é', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(cells)
        cases[buffer.getvalue().removesuffix("\r\n")] = cells
    cases['"' + 'x""' * 50_000 + '";' + "y;" * 50_000] = [
        'x"' * 50_000,
        *["y"] * 50_000,
        "",
    ]
    assert (
        evaluate_with_codegen(spark, lambda text: split_cells(text, ";"), cases)
        == cases
    )


def test_split_cells_returns_null_for_empty_input_or_malformed_quotes(spark):
    texts = ["", None, '"a', 'a"', 'a"b"', '"a"b', '"a" ;b', ' "a"', '"a"";b']
    assert evaluate_with_codegen(
        spark, lambda text: split_cells(text, ";"), texts
    ) == dict.fromkeys(texts)


def test_text_shape_and_magnitude(spark):
    assert evaluate_with_codegen(spark, text_shape, ["U0042-b", "ñ 1"]) == {
        "U0042-b": "A9-a",
        "ñ 1": "ñ 9",
    }
    magnitudes = {"0": 0, "0.9": 0, "1": 1, "7.9": 4, "8": 8, "-1000": -512, None: None}
    assert (
        evaluate_with_codegen(
            spark, lambda text: magnitude(to_number(text)), magnitudes
        )
        == magnitudes
    )


def test_composite_keys_do_not_collide(spark):
    parts = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","b', "c"),
        ("a", 'b","c'),
    ]
    assert make_dataframe(spark, "x string, y string", parts).select(
        composite_key("x", "y")
    ).distinct().count() == len(parts)
