"""SparkSession configuration for the CLI and local runs."""

from pyspark.sql import SparkSession

# The streaming queries never evict keys, so keep their state on disk rather than on the heap.
ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder() -> SparkSession.Builder:
    """Return a builder with the settings the jobs expect; master and resources are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("cotejo")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session, tuned so that scans of small files still use every core."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.files.openCostInBytes", "512k")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
