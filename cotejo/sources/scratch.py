"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, such as parsed payloads, is written as Parquet and read back.
Unlike caching, this survives executor loss, allows column pruning per reader, and gives the planner
accurate size statistics. Each application uses its own scratch directory, which is deleted on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from cotejo import settings
from cotejo.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROW_ID = "row_id"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, created on first use and deleted on exit."""
    checkpoint_dir = checkpoint_root(spark)
    if checkpoint_dir not in _application_folders:
        folder = f"{checkpoint_dir}/cotejo-{uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[checkpoint_dir] = folder
    return _application_folders[checkpoint_dir]


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the enclosing scope or the application exits."""
    return f"{_scope_folder.get() or application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Required for each streaming micro-batch."""
    folder = scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    folder: str | None = None,
    split_by: str | None = None,
    **parquet_options: str,
) -> DataFrame:
    """Eagerly write `df` to Parquet and read it back with `spark`, which defaults to the DataFrame's session.

    To keep the table after a scope exits, pass a `scratch_folder` obtained before entering it. `split_by` names
    a boolean column to partition by, so that filters on it benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    folder = folder or scratch_folder(spark)
    if split_by:
        with settings.unsorted_writes(df.sparkSession, partitions=2):
            df.write.options(**parquet_options).parquet(folder, partitionBy=split_by)
        return spark.read.schema(df.schema).parquet(folder).select(df.columns)
    df.write.options(**parquet_options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a unique `row_id` that distinguishes duplicate rows and is stable once written."""
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()))
