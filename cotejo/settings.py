"""Library settings, read from the Spark session config so they can be tuned per cluster."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.cotejo.hotKeyRows"
TABLE_BUCKETS = "spark.cotejo.tableBuckets"
FILE_ROWS = "spark.cotejo.fileRows"
MAX_LISTED_LOADS = "spark.cotejo.listedLoads"
TABLE_LOCATION = "spark.cotejo.table."
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which joins and windows split a skewed key across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "15000"))


def table_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new stored tables, defaulting to one per core."""
    return int(
        spark.conf.get(TABLE_BUCKETS, None) or spark.sparkContext.defaultParallelism
    )


def max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per stored table file, which roughly bounds how much a small update rewrites."""
    return int(spark.conf.get(FILE_ROWS, "250000"))


def max_listed_loads(spark: SparkSession) -> int:
    """Return the maximum number of load IDs to list in a scan filter. Larger sets use range filters and a join."""
    return int(spark.conf.get(MAX_LISTED_LOADS, "2000"))


def table_location(spark: SparkSession, table_name: str) -> str | None:
    """Return the location override for an input table, or None if it is read from the input directory."""
    return spark.conf.get(TABLE_LOCATION + table_name, None)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which is also the maximum useful number of splits for one key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def scan_limit(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily cap the bytes scanned per task at `most_bytes`, keeping the session's limit if it is lower."""
    previous_value = spark.conf.get(SCAN_BYTES)
    spark.conf.set(
        SCAN_BYTES,
        min(
            most_bytes,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(SCAN_BYTES, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily let each task write up to `partitions` output partitions concurrently, avoiding a sort."""
    previous_value = spark.conf.get(OPEN_WRITERS)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(OPEN_WRITERS, partitions + 1)
    try:
        yield
    finally:
        spark.conf.set(OPEN_WRITERS, previous_value)
