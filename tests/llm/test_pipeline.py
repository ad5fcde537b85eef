from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cotejo.llm.queries import PACKING_TOKENIZER
from cotejo.llm.tables import read_corpus_table
from tests.llm import test_repeats, test_simhash
from tests.llm.corpora import (
    make_edge_case_documents,
    reference_token_ids,
    collect_rows,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    """Write the smallest sample plus edge case rows that are null except for `doc_id` and `text`."""
    output_dir = tmp_path_factory.mktemp("corpus")
    documents = pq.read_table(f"{data_root}/sf0.001/documents.parquet")
    edge_cases = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in make_edge_case_documents()
        ],
        documents.schema,
    )
    pq.write_table(
        pa.concat_tables([documents, edge_cases]), output_dir / "documents.parquet"
    )
    pq.write_table(
        pq.read_table(f"{data_root}/sf0.001/labels.parquet"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return the input DataFrame followed by each stage's output, round-tripped through Parquet."""
    dfs = [with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return dfs


def texts(df):
    return collect_rows(df, "doc_id", "text")


def test_all_stages_except_last_preserve_schema(results):
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])


def test_classifier_drops_minority_of_rows_and_leaves_rest_unchanged(results):
    before = Counter(collect_rows(results[0]))
    after = Counter(collect_rows(results[1]))
    assert after < before and after.total() > 0.7 * before.total()


def test_keeps_first_document_per_near_duplicate_cluster(results):
    clusters_before = test_simhash.brute_force_clusters(texts(results[1]))
    clusters_after = test_simhash.brute_force_clusters(texts(results[2]))
    assert {doc_id for doc_id, _, _ in clusters_after} == {
        canonical_id for _, _, canonical_id in clusters_before
    }
    assert len(clusters_after) < len(clusters_before) and all(
        doc_id == canonical_id for doc_id, _, canonical_id in clusters_after
    )


def test_removes_repeated_passages_from_deduplicated_documents(results):
    reference_rows = test_repeats.brute_force_remove_repeats(texts(results[2]))
    decoded_rows = [
        (doc_id, size, retained_bytes.decode(errors="ignore"))
        for doc_id, size, _, retained_bytes in reference_rows
    ]
    expected = Counter(
        (doc_id, text) for doc_id, size, text in decoded_rows if text or not size
    )
    assert (
        Counter((doc_id, text or "") for doc_id, text in texts(results[3])) == expected
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(results[3], "text", "n_chars")
        if text
    )


def test_mixing_upsamples_word_count_by_50_percent(results):
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in texts(df)) for df in results[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.15)
    assert Counter(collect_rows(results[4])) <= Counter(collect_rows(results[3]) * 2)


def test_packing_includes_every_copy_of_mixed_documents(results):
    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for doc_id, text in texts(results[4]):
        expected_token_counts[doc_id] += len(
            reference_token_ids(PACKING_TOKENIZER, text)
        )
    for doc_id, length in collect_rows(results[5], "doc_id", "length"):
        packed_token_counts[doc_id] += length
    assert packed_token_counts == expected_token_counts


def test_end_to_end_run_matches_stage_by_stage_run(spark, data_dir, results):
    assert Counter(collect_rows(corpus_pipeline.run(spark, data_dir))) == Counter(
        collect_rows(results[-1])
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    started_stages = []

    def make_filter_stage(name, condition):
        return name, lambda spark, docs, sf_dir: started_stages.append(
            name
        ) or docs.filter(condition)

    first_stage = make_filter_stage("early", "doc_id BETWEEN 1 AND 6")
    failing_stage = make_filter_stage(
        "even", "if(doc_id < 5, true, raise_error('stop'))"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("even", "doc_id % 2 = 0")],
    )
    for _ in range(2):
        assert sorted(
            collect_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path)), "doc_id")
        ) == [(2,), (4,), (6,)]
    assert started_stages == ["early", "even", "even"]


def test_empty_input_returns_no_rows(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
