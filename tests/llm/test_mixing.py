from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cotejo.llm.mixing import SourceMixer
from cotejo.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    collect_rows,
    read_documents,
    with_conflicting_columns,
    split_words,
)


def make_source_documents_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget, remaining_weight = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        allocations = {
            source: remaining_budget * weight / remaining_weight
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        capped_targets |= {
            source: 2 * source_sizes[source]
            for source in sources_over_cap
            if weights.pop(source)
        }


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert all(
            (
                abs(row.copies - target / source_sizes[source]) < 1
                if row.size
                else row.copies == 0
            )
            for row in rows
        )


@pytest.fixture(scope="module")
def uneven():
    sources = ["hot"] * 6 + ["B", "a", "\uffff", "😀", None, ""]
    rows = [
        (seed, generate_text(seed, 5 + seed % 40), sources[seed % 12])
        for seed in range(240)
    ]
    return (
        rows
        + [(*row, "hot") for row in make_edge_case_documents()]
        + [(500, None, "void")]
        + [(501, "x y", "same")] * 30
    )


def test_plan_meets_targets_and_is_independent_of_partitioning(spark, cramped, uneven):
    plan = TRAINING_MIX.plan(make_source_documents_df(spark, uneven)).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in uneven
    )
    assert_meets_targets(plan)
    assert Counter(
        TRAINING_MIX.plan(make_source_documents_df(cramped, uneven[::-1])).collect()
    ) == Counter(plan)


def test_apply_replicates_rows_as_planned_without_python_udfs(spark, uneven):
    df = make_source_documents_df(spark, uneven)
    mixed_df = TRAINING_MIX.apply(df)
    planned_copies = Counter()
    for row in TRAINING_MIX.plan(df).collect():
        planned_copies[row.doc_id] += row.copies
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
    assert mixed_df.columns == df.columns and set(mixed_df.collect()) <= set(
        df.collect()
    )
    assert not any(
        node in mixed_df._jdf.queryExecution().toString()
        for node in ("Python", "Arrow", "Pandas")
    )


def test_named_source_weights_match_hand_computed_targets(spark):
    rows = [
        (doc_id, "w " * 10, source)
        for doc_id, source in enumerate(["big"] * 8 + [None, "unlisted"])
    ]
    plan_df = SourceMixer(
        {"big": 1, None: 1, "absent": 5}, volume=1, max_epochs=3
    ).plan(make_source_documents_df(spark, rows))
    totals_df = plan_df.groupBy("source", "target").agg(F.sum("copies"))
    assert set(collect_rows(totals_df)) == {
        ("big", 70.0, 7),
        (None, 30.0, 3),
        ("unlisted", 0.0, 0),
    }


def test_samples_documents_in_proportion_to_quality(spark):
    quality_col = expr("array(3, 1, double('nan'), NULL, -1)[id % 5]")
    df = spark.range(50_000).select(
        col("id").alias("doc_id"), quality_col.alias("merit")
    )
    df = df.withColumns({"text": lit("word"), "source": lit("only")})
    sample_counts = Counter(
        row.merit
        for row in SourceMixer([1], volume=0.03, quality="merit").apply(df).collect()
    )
    assert sample_counts.keys() == {1, 3} and sample_counts.total() == 1500
    assert sample_counts[3] / sample_counts[1] == pytest.approx(2.9, abs=0.45)


def test_empty_input_returns_no_rows(spark):
    assert TRAINING_MIX.plan(make_source_documents_df(spark, [])).collect() == []


def test_source_mix_query_meets_targets(spark, corpus_dir):
    plan = source_mix(spark, corpus_dir).collect()
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in read_documents(corpus_dir)
    }
    assert {row.doc_id: row.size for row in plan} == word_counts
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_meets_targets(plan)
