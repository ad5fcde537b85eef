"""Helpers for reading input tables as streams and processing them in micro-batches."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from cotejo import settings
from cotejo.sources.files import resolve_hadoop_path
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3
MIN_ROWS_PER_FILE = 5_000


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream of the Parquet files arriving at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    # The file source only accepts a single file if its path is a glob pattern.
    source_path = (
        f"{path[:-1]}[{path[-1]}]"
        if file_system.getFileStatus(hadoop_path).isFile()
        else path
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of at least `min_batches` micro-batches, for a dry run of a streaming job."""
    df = read_table(spark, data_dir, table)
    rows_per_batch = max(1, df.count() // min_batches)
    rows_per_file = min(
        rows_per_batch,
        max(MIN_ROWS_PER_FILE, rows_per_batch // spark.sparkContext.defaultParallelism),
    )
    landing_dir = scratch_folder(spark)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        landing_dir, compression="zstd"
    )
    num_files = len(spark.read.schema(df.schema).parquet(landing_dir).inputFiles())
    # Split the files evenly, but cap the batch size so that the last batch is not empty.
    files_per_batch = max(
        1,
        min(ceil(num_files / min_batches), (num_files - 1) // max(1, min_batches - 1)),
    )
    return read_file_stream(spark, landing_dir, table, files_per_batch)


def resolve_stream_and_output_dir(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None
) -> tuple[DataFrame, str]:
    """Return a job's input stream and the output directory for its tables.

    With `out_dir`, the job streams the input table directly, and each run processes the files added since
    the previous run. Without it, the job is a dry run: the table is replayed into scratch space.
    """
    if out_dir is None:
        return replay_table(spark, data_dir, table), scratch_folder(spark)
    return (
        read_file_stream(
            spark,
            settings.table_location(spark, table) or table_path(data_dir, table),
            table,
        ),
        out_dir,
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, without a watermark.

    Streaming deduplication has no partial aggregation step. Deduplicating per source partition first keeps
    a heavily duplicated key from skewing one task, at the cost of storing each key in both stages' state.
    """
    partially_deduped_df = stream.withColumn(
        "origin", spark_partition_id()
    ).dropDuplicates([*keys, "origin"])
    return partially_deduped_df.drop("origin").dropDuplicates(list(keys))


def build_batch_writer(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    out_dir: str,
    split_by: str | None = None,
) -> DataStreamWriter:
    """Build a writer that materializes each micro-batch and passes it to `batch_fn` with its batch ID.

    The checkpoint is stored alongside the job's tables because batch IDs are only valid for that pairing.
    The batch is read back in the caller's session, where adaptive query execution is enabled.
    `split_by` is forwarded to `materialize`.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_fn(
                materialize(batch_df, spark, split_by=split_by, compression="zstd"),
                batch_id,
            )

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )


def drain(writer: DataStreamWriter) -> None:
    """Run the streaming query until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
