"""Helpers for running NumPy kernels over size-bounded chunks in Spark tasks and materializing the results."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotejo.llm.arrays import split_by_size
from cotejo.sources.scratch import materialize
from cotejo.sources.workers import ship_library

CHUNK_BYTES = "spark.cotejo.llm.chunkBytes"
DEFAULT_CHUNK_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Chunks = Iterable[pa.RecordBatch]


def chunk_bytes(spark: SparkSession) -> int:
    """Return the configured chunk size in bytes of text. A kernel's working memory is tens of times larger."""
    return int(spark.conf.get(CHUNK_BYTES, str(DEFAULT_CHUNK_BYTES)))


def text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a UDF's input array into chunks of the default size."""
    return (
        texts[start:end]
        for start, end in split_by_size(
            pc.binary_length(texts).to_numpy(), DEFAULT_CHUNK_BYTES
        )
    )


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Chunks], Chunks],
    schema: StructType | str,
    by: str = "text",
) -> DataFrame:
    """Apply `kernel` to each partition as a stream of chunks, sized by bytes in column `by`. Rows are never split."""
    ship_library(df.sparkSession)
    target_bytes = chunk_bytes(df.sparkSession)

    def split_batches(batches: Chunks) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch[by]).to_numpy(), target_bytes
            ):
                yield batch.slice(start, end - start)

    return df.mapInArrow(lambda batches: iter(kernel(split_batches(batches))), schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    by: str = "text",
) -> DataFrame:
    """Like `map_partitions`, but apply `kernel` to each chunk independently."""
    return map_partitions(df, lambda chunks: map(kernel, chunks), schema, by)


def stored(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` to shared scratch storage with zstd compression and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_cleanup = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder=folder, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP, previous_cleanup)
