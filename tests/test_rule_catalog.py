from cotejo.quality.catalog import catalog_rule_violations, read_rules
from tests.builders import make_dataframe, payload, collect_sorted_rows, write_tables

INVALID_RULES = {
    "unknown kind": [("Required", ["tit_id"], []), (None, ["tit_id"], [])],
    "null list or element": [
        ("required", None, []),
        ("required", ["tit_id"], None),
        ("one_of", ["tit_id"], [None]),
    ],
    "no or unknown fields": [
        ("required", [], []),
        ("unique", ["TIT_ID"], []),
        ("required", ["row_id"], []),
    ],
    "fields do not fit the kind": [
        ("at_least", ["anio"], ["0"]),
        ("ordered", ["nov_iva", "nov_fec_ini_periodo"], []),
        ("matches", ["nov_iva"], ["1"]),
        ("one_of", ["tit_id", "ben_id"], ["1"]),
    ],
    "arguments do not fit the kind": [
        ("above", ["nov_iva"], []),
        ("required", ["tit_id"], ["x"]),
    ],
    "bound is not a number": [
        ("at_least", ["nov_iva"], ["1,5"]),
        ("above", ["nov_iva"], ["NaN"]),
    ],
    "invalid pattern": [
        ("matches", ["tit_id"], ["[0-9"]),
        ("matches", ["tit_id"], ["1)(2"]),
    ],
}


def test_invalid_rules_are_skipped_and_logged(spark, caplog):
    rows = [
        (f"{reason} {n}", *rule)
        for reason, rules in INVALID_RULES.items()
        for n, rule in enumerate(rules)
    ]
    valid_rules, skipped_rules = read_rules(
        make_dataframe(
            spark, "rule_catalog", [*rows, ("fine", "required", ["anio"], [])]
        )
    )
    assert [rule.name for rule in valid_rules] == ["fine"]
    assert skipped_rules == {row[0]: row[0].rsplit(" ", 1)[0] for row in rows}
    assert all(name in caplog.text for name in skipped_rules)


def test_catalog_values_are_not_interpreted_as_sql(spark, tmp_path):
    catalog = [
        ("it's, `odd`", "one_of", ["nov_tipo"], ["') OR true --"]),
        ("either", "matches", ["tit_id"], ["1|00"]),
        ("twice", "unique", ["tit_id", "tit_id"], []),
    ]
    data_dir = write_tables(
        tmp_path,
        load_fields=[(1, 1, payload(), 1), (2, 1, payload(), 1)],
        rule_catalog=catalog,
    )
    expected = [
        (load_id, 1, name) for load_id in (1, 2) for name in ("either", "it's, `odd`")
    ]
    assert collect_sorted_rows(catalog_rule_violations(spark, data_dir)) == expected


def test_bounds_are_exact_and_large_catalog_is_applied_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cotejo.quality.catalog.RULES_PER_PASS", 4)
    violated_by_zero = {
        "at_least 0.0000004": True,
        "at_least -0.0000004": False,
        "above -0.0000004": False,
        "above 0": True,
        "at_least 0e99": False,
        "at_least 1000000000000": True,
        "above -1e99999999999999999999": False,
        "at_least 1e-99999999999999999999": True,
        "at_least 1e99999999999999999999": True,
    }
    catalog = [
        (name, name.split()[0], ["nov_iva"], name.split()[1:])
        for name in violated_by_zero
    ]
    data_dir = write_tables(
        tmp_path, load_fields=[(1, 1, payload(nov_iva="0"), 1)], rule_catalog=catalog
    )
    violations = collect_sorted_rows(
        catalog_rule_violations(spark, data_dir), "rule_name"
    )
    assert violations == sorted(
        (name,) for name, is_violated in violated_by_zero.items() if is_violated
    )
