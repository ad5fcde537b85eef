from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cotejo.llm.network import MLPClassifier
from cotejo.llm.quality import QualityClassifier
from cotejo.llm.queries import quality_scores
from cotejo.llm.word_vectors import WordVectors
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_mixed_quality_text(seed):
    """Generate text that is low quality (uppercase or repetitive) for every third seed."""
    words = generate_text(seed, 60 + seed % 50).split()
    low_quality_words = (
        [f"{word.upper()}!!" for word in words] if seed % 2 else sorted(words[:3] * 25)
    )
    return " ".join(words if seed % 3 else low_quality_words)


@pytest.fixture(scope="module")
def documents():
    return [
        (seed, generate_mixed_quality_text(seed)) for seed in range(300)
    ] + make_edge_case_documents()


def train(spark, documents, **options):
    labels = [(seed, int(seed % 3 > 0)) for seed in range(200)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (9006, 1),
    ]
    return QualityClassifier.train(
        make_documents_df(spark, documents),
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA)),
        **options,
    )


def test_filters_unseen_low_quality_documents_and_preserves_other_rows(
    spark, documents
):
    unseen_df = make_documents_df(spark, documents[200:300])
    filtered_df = train(spark, documents, max_labelled=150).keep_good(unseen_df)
    assert sorted(collect_rows(filtered_df)) == sorted(
        row for row in collect_rows(unseen_df) if row[0] % 3
    )


def test_scores_depend_only_on_text_regardless_of_partitioning(
    spark, cramped, documents
):
    results = []
    for session, rows in ((spark, documents), (cramped, documents[::-1])):
        scored = collect_rows(
            train(session, rows).with_scores(make_documents_df(session, rows)),
            "text",
            "score",
        )
        assert len(scored) == len(rows) and len(set(scored)) == len(dict(scored))
        results.append(dict(scored))
    assert results[0] == pytest.approx(results[1])
    assert results[0][None] == results[0][""] and all(
        0 <= score <= 1 for score in results[0].values()
    )


def test_score_defaults_to_half_without_training_data(spark):
    classifier = QualityClassifier.train(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.with_scores(make_documents_df(spark, [])).collect() == []
    assert (
        collect_rows(
            classifier.with_scores(
                make_documents_df(spark, [(1, "some words"), (2, None)])
            ),
            "score",
        )
        == [(0.5,)] * 2
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sat", "the dog sat", "one spoon more"]
    vectors = WordVectors.learn(
        make_documents_df(spark, list(enumerate(texts))), dimensions=64
    )
    cat, dog, spoon = vectors.pool(pa.array(["cat", "dog", "spoon"]))[:, 65:129]
    assert cat @ dog == pytest.approx(1) and cat @ spoon < 0.5


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(12_000, 2))
    expected_classes = features[:, 0] * features[:, 1] > 0
    labels = (rng.random(12_000) < 1 / (1 + np.exp(-3 * features.prod(axis=1)))).astype(
        float
    )
    network = MLPClassifier.fit(features[:8000], labels[:8000])
    scores = network.probabilities(features[8000:])
    assert np.mean((scores > 0.5) == expected_classes[8000:]) > 0.9
    assert labels[8000:][scores > 0.5].mean() == pytest.approx(
        scores[scores > 0.5].mean(), abs=0.04
    )
    assert (
        network.calibrated(features, rng.permutation(labels)).temperature
        > 5 * network.temperature
    )


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 5 == 0)
    result = (
        quality_scores(spark, corpus_dir)
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
    )
    held_out_predictions = labels[held_out].merge(result)
    assert (
        held_out_predictions.held_out.all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    assert (
        held_out_predictions.predicted == held_out_predictions.quality
    ).mean() > 0.93

    labels.loc[held_out, "quality"] = 1 - labels.quality[held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{corpus_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert (
        quality_scores(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id", ignore_index=True)
        .equals(result)
    )
