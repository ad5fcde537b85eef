"""Task retries must not affect results, even if the failed attempt already produced its output and wrote files."""

from collections import Counter
from uuid import uuid4

import pytest
from pyspark import TaskContext

from cotejo.llm import queries
from tests.llm.corpora import collect_rows


def fail_first_task_attempts(spark, monkeypatch, marker_dir):
    """Fail each `mapInArrow` task once after its last batch, writing a marker file per failure to `marker_dir`."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def failing_map_in_arrow(df, func, schema):
        def fail_once(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / uuid4().hex).touch()
                raise ConnectionError("A loss made up for the test")

        return original_map_in_arrow(df, fail_once, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", failing_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [
        queries.document_fingerprints,
        queries.repeated_passages,
        queries.quality_scores,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.tokenized_corpus,
        queries.packed_pieces,
    ],
)
def test_task_retries_do_not_change_results(
    spark, data_root, monkeypatch, tmp_path, query
):
    data_dir = f"{data_root}/sf0.001"
    baseline = Counter(map(repr, collect_rows(query(spark, data_dir))))
    fail_first_task_attempts(spark, monkeypatch, tmp_path)
    assert Counter(map(repr, collect_rows(query(spark, data_dir)))) == baseline
    assert any(tmp_path.iterdir())
