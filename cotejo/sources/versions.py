"""Versioning for outputs that are regenerated on every run, such as models or exported files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from cotejo.sources import files


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path under `folder` and publish it as the current version on success. Older versions are retained."""
    version_id = uuid4().hex
    yield f"{folder}/{version_id}"
    published_versions = files.list_names(spark, f"{folder}/versions")
    files.write_text_atomically(
        spark,
        f"{folder}/versions",
        f"{max(map(int, published_versions), default=0) + 1:012}",
        version_id,
    )


def has_version(spark: SparkSession, folder: str) -> bool:
    return bool(files.list_names(spark, f"{folder}/versions"))


def current_version(spark: SparkSession, folder: str) -> str:
    published_versions = files.list_names(spark, f"{folder}/versions")
    if not published_versions:
        raise FileNotFoundError(f"Nothing has been written to {folder}")
    return f"{folder}/" + files.read_text(
        spark, f"{folder}/versions/{published_versions[-1]}"
    )
