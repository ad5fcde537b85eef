"""Tests for results with no SQL reference: held-out accuracy, injected anomalies and error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cotejo.finance.totals import approx_distinct_members
from cotejo.models.anomalies import line_anomaly_scores
from cotejo.models.premiums import (
    expected_premium_model,
    train_premium_model,
    with_expected_premium,
)
from cotejo.models.reviews import review_rejection_model
from cotejo.models.suggestions import MIN_SUPPORT, suggested_rules
from cotejo.models.traits import load_model, load_quality
from tests.builders import (
    make_dataframe,
    payload,
    collect_sorted_rows,
    update,
    write_tables,
)
from tests.expected import ExpectedResults


def test_premium_model_is_accurate_on_held_out_lines(spark, data_root, tmp_path):
    pdf = expected_premium_model(spark, f"{data_root}/sf0.01", str(tmp_path)).toPandas()
    assert np.isfinite(pdf.expected_premium).all() and (pdf.expected_premium > 0).all()
    premium = pdf.nov_valor_prima_dia.astype(float)
    errors = ((pdf.expected_premium - premium).abs() / premium)[
        pdf.held_out & (premium > 0)
    ]
    assert len(errors) >= 1000 and errors.median() <= 0.06
    metrics = load_quality(spark, str(tmp_path))
    assert metrics == {
        "rows": len(errors),
        "median_relative_error": pytest.approx(errors.median(), abs=1e-3),
    }

    schema = "nov_grupo_etario string, ser_dpto string, anio int, mes int"
    unseen_df = with_expected_premium(
        make_dataframe(spark, schema, [("new", "00", 2031, 1), ()]),
        load_model(str(tmp_path)),
    )
    assert all(
        premium.quantile(0.1) < row.expected_premium < premium.quantile(0.9)
        for row in unseen_df.collect()
    )


def test_premium_model_is_unaffected_by_outliers_and_held_out_labels(spark, tmp_path):
    def make_premium(line_number: int) -> int:
        baseline = 100 if line_number % 2 else 400
        return (
            999_999
            if line_number % 5 == 0
            else baseline * 30 if line_number % 7 == 0 else baseline
        )

    staged_rows = [
        (
            1,
            n,
            payload(nov_grupo_etario=str(n % 2), nov_valor_prima_dia=make_premium(n)),
            1,
        )
        for n in range(100)
    ]
    staged_rows += [
        (1, None, payload(nov_grupo_etario="0", nov_valor_prima_dia="1"), 1)
    ] * 200
    scored_df = expected_premium_model(
        spark, write_tables(tmp_path, load_fields=staged_rows)
    )
    predictions = collect_sorted_rows(
        scored_df.select("nov_grupo_etario", "expected_premium").distinct()
    )
    assert predictions == [
        ("0", pytest.approx(400, rel=0.01)),
        ("1", pytest.approx(100, rel=0.01)),
    ]


def test_rare_category_of_high_cardinality_feature_affects_prediction(spark):
    lines_df = spark.range(7501).selectExpr(
        "if(id = 0, 'rare', string(id % 2500)) AS nov_grupo_etario",
        "'05' AS ser_dpto",
        "2024 AS anio",
        "3 AS mes",
        "if(id = 0, 900, 100) AS nov_valor_prima_dia",
    )
    scored_df = with_expected_premium(
        lines_df.where("nov_grupo_etario = 'rare'"), train_premium_model(lines_df)
    )
    assert scored_df.first().expected_premium == pytest.approx(900, rel=0.1)


def test_expected_premium_is_null_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        load_fields=[(1, 5, payload(), 1), (1, 6, payload(nov_valor_prima_dia="0"), 1)],
    )
    assert collect_sorted_rows(
        expected_premium_model(spark, data_dir), "expected_premium"
    ) == [(None,), (None,)]


def test_rejection_model_auc_exceeds_verdict_baseline(spark, data_root, tmp_path):
    pdf = review_rejection_model(spark, f"{data_root}/sf0.1", str(tmp_path)).toPandas()
    assert (
        pdf.reject_score.between(0, 1).all()
        and (pdf.held_out == (pdf.linea % 5 == 0)).all()
    )
    rejected, accepted = (
        pdf.reject_score[pdf.held_out & (pdf.rechazada == label)].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(rejected[:, None] - accepted).mean() + 1) / 2
    metrics = load_quality(spark, str(tmp_path))
    assert metrics["rows"] >= 1000 and metrics["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert auc >= 0.75 and auc > metrics["area_under_roc_of_verdict"]


def test_held_out_labels_do_not_affect_rejection_scores(strained, awkward, tmp_path):
    def read_rows(table: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in pq.read_table(f"{awkward.data_dir}/{table}.parquet").to_pylist()
        ]

    tables = {
        name: read_rows(name) for name in ("load_fields", "loads", "affiliate_updates")
    }
    relabeled = [
        (*review[:3], 1 if review[2] % 5 == 0 else review[3])
        for review in read_rows("line_reviews")
    ]
    scores = [
        dict(
            collect_sorted_rows(
                review_rejection_model(strained, data_dir), "review_id", "reject_score"
            )
        )
        for data_dir in (
            awkward.data_dir,
            write_tables(tmp_path, line_reviews=relabeled, **tables),
        )
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    key_counts = Counter(
        (line["load_id"], line["linea"]) for line in awkward.rows("typed_lines")
    )
    assert set(scores[0]) == {
        review[0] for review in relabeled if key_counts[review[1:3]] == 1
    }


def test_single_class_training_data_gives_constant_score(spark, tmp_path):
    staged_rows = [
        (1, line_number, payload(tit_id=str(line_number)), 1) for line_number in (4, 5)
    ]
    data_dir = write_tables(
        tmp_path, load_fields=staged_rows, line_reviews=[(1, 1, 4, 1), (2, 1, 5, 0)]
    )
    assert collect_sorted_rows(
        review_rejection_model(spark, data_dir), "review_id", "reject_score"
    ) == [(1, 1.0), (2, 1.0)]


def test_injected_anomalies_rank_first_and_report_anomalous_feature(spark, tmp_path):
    anomalies = {
        "discount_percent": {
            "nov_descuento": "-800",
            "nov_valor_con_dcto": "200",
            "nov_iva": "38",
        },
        "days_billed_late": {
            "nov_fec_ini_periodo": "2019-03-01",
            "nov_fec_fin_periodo": "2019-03-10",
        },
        "days_beyond_period": {"nov_fec_fin_periodo": "2024-03-02"},
    }
    lines = [*anomalies.values(), {"nov_tipo": "rejected"}, *[{}] * 100]
    staged_rows = [
        (1, line_number, payload(tit_id=str(line_number), **cells), 1)
        for line_number, cells in enumerate(lines)
    ]
    scored_df = line_anomaly_scores(
        spark,
        write_tables(
            tmp_path, load_fields=staged_rows, affiliate_updates=[update()] * 2
        ),
    )
    ranked = collect_sorted_rows(scored_df, "anomaly_rank", "linea", "oddest_aspect")
    assert [row[0] for row in ranked] == list(range(1, len(lines)))
    assert [row[1:] for row in ranked[:3]] == list(enumerate(anomalies))


def test_suggested_rules_are_new_and_report_correct_violation_counts(
    spark, sample, tmp_path
):
    rules = suggested_rules(spark, sample.data_dir).collect()
    assert {rule.rule_kind for rule in rules} == {
        "required",
        "at_least",
        "ordered",
        "one_of",
        "matches",
        "unique",
    }
    names = {rule.rule_name for rule in rules}
    assert (
        "one_of__nov_grupo_etario" in names
        and not {"one_of__nov_tipo", "required__tit_id"} & names
    )

    accepted = [
        (row["load_id"], row["linea"], row["valor"])
        for row in sample.rows("judged_lines")
        if row["accepted"]
    ]
    expected = ExpectedResults(
        write_tables(
            tmp_path, load_fields=accepted, rule_catalog=[rule[:4] for rule in rules]
        )
    )
    violations = Counter(
        row["rule_name"] for row in expected.rows("catalog_rule_violations")
    )
    assert {rule.rule_name: rule.violating_lines for rule in rules} == {
        name: violations[name] for name in names
    }
    assert max(violations.values()) <= (1 - MIN_SUPPORT) * len(accepted)


def test_suggested_rules_infer_long_value_lists_and_composite_keys(spark, tmp_path):
    cells = (
        {"tit_id": str(n), "ser_dpto": f"{n % 28:02}", "ben_id": str(n // 28)}
        for n in range(280)
    )
    data_dir = write_tables(
        tmp_path, load_fields=[(1, 1, payload(**overrides), 1) for overrides in cells]
    )
    rules = {
        rule.rule_name: rule.args for rule in suggested_rules(spark, data_dir).collect()
    }
    assert rules["one_of__ser_dpto"] == [f"{code:02}" for code in range(28)]
    assert rules["matches__tit_id"] == ["[0-9]{1,3}"] and "one_of__tit_id" not in rules
    assert {name for name in rules if name.startswith("unique")} == {
        "unique__tit_id",
        "unique__ben_id__ser_dpto",
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_distinct_members_is_within_tolerance(spark, request, tables):
    expected = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for line in expected.rows("judged_lines"):
        if line["anio"] is not None:
            for key in (
                ("month", line["anio"], line["mes"]),
                ("year", line["anio"], None),
                ("all", None, None),
            ):
                groups[key].append(line)
    estimates = {
        row[:3]: row
        for row in approx_distinct_members(spark, expected.data_dir).collect()
    }
    assert estimates.keys() == groups.keys()
    for key, lines in groups.items():
        users = {line["cod_usuario"] for line in lines} - {None}
        rejected_users = {
            line["cod_usuario"] for line in lines if not line["accepted"]
        } - {None}
        assert estimates[key].line_count == len(lines)
        assert estimates[key][4:] == pytest.approx(
            (len(users), len(rejected_users)), rel=0.05
        )
