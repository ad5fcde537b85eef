"""Make this library and shared files available to Python workers, which have no SparkSession."""

import io
import re
import zipfile
from pathlib import Path
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

import cotejo
from cotejo.sources.files import resolve_hadoop_path, write_file_atomically
from cotejo.sources.scratch import application_folder

_applications_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so it does not need to be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(cotejo.__file__).parent
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = qualify_path(spark, application_folder(spark))
    zip_name = f"cotejo-{uuid4().hex}.zip"
    write_file_atomically(spark, folder, zip_name, zip_buffer.getvalue())
    sc.addPyFile(f"{folder}/{zip_name}")
    _applications_with_library.add(sc.applicationId)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` with the scheme and authority resolved by the session, so it is unambiguous on any node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI from `qualify_path`, for use in tasks without a session."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
