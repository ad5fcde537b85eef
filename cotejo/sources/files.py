"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding hidden and marker files, or [] if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
    file_system, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/_{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name} was written by another run")


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    write_file_atomically(spark, folder, name, text.encode())
