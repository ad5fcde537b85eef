from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from cotejo import settings
from cotejo.sources import files
from cotejo.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    checkpoint_root,
)
from cotejo.sources.stored import IDS_PER_RANGE, StoredTable, by_id_range
from tests.builders import make_dataframe, collect_sorted_rows

SCHEMA = "id bigint, amount bigint"
NEXT_RANGE_ID = IDS_PER_RANGE + 1


@pytest.fixture
def table(strained, tmp_path) -> StoredTable:
    stored_table = StoredTable(strained, str(tmp_path), by_id_range("id"))
    stored_table.overwrite(
        make_dataframe(
            strained, SCHEMA, [(None, 0), (1, 10), (2, 20), (NEXT_RANGE_ID, 30)]
        )
    )
    return stored_table


def test_read_by_id_prunes_partitions(table):
    assert collect_sorted_rows(table.read_where(id=NEXT_RANGE_ID)) == [
        (NEXT_RANGE_ID, 30)
    ]
    assert (
        len(table.read_where(id=NEXT_RANGE_ID).inputFiles())
        == 1
        < len(table.read().inputFiles())
    )


def test_replace_rewrites_only_files_with_matching_keys(table):
    untouched_files = set(table.read_where(id=NEXT_RANGE_ID).inputFiles())
    updates_df = make_dataframe(
        table.spark, SCHEMA, [(1, 11), (1, 12), (NEXT_RANGE_ID + 1, 40)]
    )
    for _ in range(2):
        table.replace(
            make_dataframe(table.spark, "id bigint", [(1,), (2,)]),
            updates_df.filter("id = 1"),
        )
    table.replace(updates_df.filter("id > 1").select("id"), updates_df.filter("id > 1"))
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        (1, 11),
        (1, 12),
        (NEXT_RANGE_ID, 30),
        (NEXT_RANGE_ID + 1, 40),
    ]
    assert untouched_files <= set(table.read().inputFiles())


def test_replace_can_empty_a_partition(table):
    table.replace(
        make_dataframe(table.spark, "id bigint", [(NEXT_RANGE_ID,)]),
        make_dataframe(table.spark, SCHEMA, []),
    )
    assert table.read_where(id=NEXT_RANGE_ID).count() == 0


def test_merge_is_idempotent_for_replayed_batch(table):
    def sum_amounts_by_id(df):
        return df.groupBy("id").sum("amount").toDF("id", "amount")

    for writer in (table, StoredTable(table.spark, table.path, table.layout)):
        writer.merge(
            make_dataframe(table.spark, SCHEMA, [(1, 5)]),
            ["id"],
            sum_amounts_by_id,
            batch_id=0,
        )
    assert collect_sorted_rows(table.read_where(id=1)) == [(1, 15)]


def test_reads_are_isolated_from_uncommitted_and_later_writes(table):
    snapshot_df = table.read()
    pending_write = table.draft(make_dataframe(table.spark, SCHEMA, [(3, 1)]))
    assert table.read().count() == 4
    assert len(table.unused_files()) == 1
    table.commit(pending_write)
    assert (snapshot_df.count(), table.read().count(), len(table.unused_files())) == (
        4,
        1,
        len(snapshot_df.inputFiles()),
    )


@pytest.mark.parametrize("loads", [200, 2000])
def test_replacing_small_load_in_shared_partition_rewrites_one_file(
    spark, tmp_path, loads
):
    session = spark.newSession()
    session.conf.set(settings.FILE_ROWS, 250)
    table = StoredTable(session, f"{tmp_path}/a table", by_id_range("id"))
    table.overwrite(
        session.range(5 * loads).selectExpr("id div 5 AS id", "1L AS amount")
    )
    for load_id in (77, 78, 77):
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.replace(
            make_dataframe(session, "id bigint", [(load_id,)]),
            make_dataframe(session, SCHEMA, [(load_id, 100)]),
        )
        assert (
            sum(
                pq.read_metadata(path).num_rows
                for path in set(tmp_path.rglob("*.parquet")) - existing_files
            )
            <= 300
        )
    for path in table.unused_files():
        Path(path).unlink()
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        == 5 * loads - 8
    )
    assert collect_sorted_rows(table.read().groupBy().sum("amount")) == [
        (5 * loads + 190,)
    ]


def test_commit_fails_after_concurrent_write(table):
    pending_write = table.draft(table.read())
    StoredTable(table.spark, table.path, table.layout).append(
        make_dataframe(table.spark, SCHEMA, [(3, 1)])
    )
    with pytest.raises(FileExistsError):
        table.commit(pending_write)
    assert table.read().count() == 5


def test_fragmented_partition_compacts_only_small_writes(table, monkeypatch):
    monkeypatch.setattr("cotejo.sources.stored.MAX_APPENDS", 2)
    initial_files = set(table.read_where(id=NEXT_RANGE_ID).inputFiles())
    table.append(
        make_dataframe(
            table.spark, SCHEMA, [(NEXT_RANGE_ID + 1, amount) for amount in range(1000)]
        )
    )
    large_write_files = (
        set(table.read_where(id=NEXT_RANGE_ID).inputFiles()) - initial_files
    )
    for batch_id in (0, 1, 1):
        table.append(
            make_dataframe(table.spark, SCHEMA, [(NEXT_RANGE_ID, batch_id)]), batch_id
        )
    result_df = table.read_where(id=NEXT_RANGE_ID)
    assert collect_sorted_rows(result_df) == [
        (NEXT_RANGE_ID, 0),
        (NEXT_RANGE_ID, 1),
        (NEXT_RANGE_ID, 30),
    ]
    assert (
        large_write_files < set(result_df.inputFiles())
        and len(result_df.inputFiles()) == len(large_write_files) + 1
    )


def test_table_preserves_original_bucket_count(table, spark):
    wraparound_id = 3 * IDS_PER_RANGE
    table.append(make_dataframe(table.spark, SCHEMA, [(wraparound_id, 1)]))
    assert (
        StoredTable(spark, table.path, table.layout)
        .read_where(id=wraparound_id)
        .count()
        == 1
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path), by_id_range("id")).read()


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "note", "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_file.is_relative_to(urlparse(checkpoint_root(spark)).path)
    assert not inner_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize(
    "rows", [[], [(True, 1)], [(None, 1), (False, None), (True, 2), (True, 2)]]
)
def test_partitioned_scratch_table_preserves_rows_and_schema(spark, rows):
    session = spark.newSession()
    source_df = make_dataframe(session, "flag boolean, id bigint", rows)
    materialized_df = materialize(source_df, split_by="flag")
    assert (materialized_df.dtypes, collect_sorted_rows(materialized_df)) == (
        source_df.dtypes,
        rows,
    )
    assert session.conf.get(settings.OPEN_WRITERS) == "0"


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        checkpoint_root(
            SimpleNamespace(
                conf={CHECKPOINT_DIR: "hdfs:///x/"}, sparkContext=spark_context
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
