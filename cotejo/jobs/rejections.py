"""Export rejected lines and their rejection reasons as CSV files for senders to correct."""

import shutil
from functools import partial
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id

from cotejo import settings
from cotejo.operators.extract import READABLE
from cotejo.operators.hot_keys import find_hot_keys
from cotejo.plans.layout import LINE_ID
from cotejo.plans.lines import UNREADABLE, candidate_lines
from cotejo.plans.verdicts import (
    DUPLICATE_KEY,
    finalize_verdicts,
    is_ok,
    with_line_rule_failures,
)
from cotejo.sources import files
from cotejo.sources.scratch import (
    ROW_ID,
    materialize,
    materialize_with_ids,
    scratch_folder,
)
from cotejo.sources.tables import scan_staged_lines
from cotejo.sources.versions import current_version, new_version
from cotejo.sources.workers import open_folder, qualify_path, ship_library

REJECTION_SCHEMA = "load_id bigint, linea bigint, reasons string, valor string"

# Escape quotes by doubling them, as spreadsheets expect. Payloads are never trimmed or otherwise altered.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def rejections(staged: DataFrame) -> DataFrame:
    """Return unreadable and invalid lines with their rejection reasons and raw payloads.

    Duplicate detection uses only the keys; payloads are joined back to the failed lines afterwards.
    """
    validated = with_line_rule_failures(candidate_lines(staged))
    validated = materialize_with_ids(
        validated.select(*DUPLICATE_KEY, "linea", "failed_rules", "valor", READABLE)
    )
    failed = finalize_verdicts(validated.filter(READABLE).drop("valor")).filter(
        ~is_ok()
    )
    reasons = materialize(failed.select(ROW_ID, col("failed_rules").alias("reasons")))
    unreadable = validated.filter(~col(READABLE)).withColumn("reasons", lit(UNREADABLE))
    return (
        validated.join(reasons, ROW_ID)
        .unionByName(unreadable)
        .select(*LINE_ID, "reasons", "valor")
    )


def write_rejection_files(rejected: DataFrame, folder: str) -> None:
    """Write a new version of `folder`, keeping each load's lines contiguous in one file and sorted by line number.

    Skewed loads are range-partitioned, then sorted and serialized in parallel. Only concatenation runs in one task.
    """
    rejected = materialize(rejected)
    hot_keys = find_hot_keys(rejected, ["load_id"])
    with new_version(rejected.sparkSession, folder) as version:
        non_skewed = (hot_keys.without(rejected) if hot_keys else rejected).repartition(
            "load_id"
        )
        sorted_rows = non_skewed.sortWithinPartitions(
            "load_id", asc_nulls_last("linea")
        )
        sorted_rows.write.options(**CSV_DIALECT, maxRecordsPerFile=0).csv(version)
        if hot_keys:
            _write_hot_loads(hot_keys.only(rejected), hot_keys.total_slices, version)


def _write_hot_loads(rejected: DataFrame, num_slices: int, version: str) -> None:
    spark = rejected.sparkSession
    sort_cols = ["load", asc_nulls_last("linea")]
    indexed = rejected.withColumns(
        {"load": col("load_id"), "place": monotonically_increasing_id()}
    )
    partitioned = indexed.repartitionByRange(
        min(num_slices, settings.shuffle_partitions(spark)), *sort_cols, "place"
    ).drop("place")
    parts_dir = scratch_folder(spark)
    partitioned.sortWithinPartitions(*sort_cols).write.options(
        **CSV_DIALECT | {"header": False}
    ).partitionBy("load").csv(parts_dir)

    ship_library(spark)
    load_dirs = files.list_names(spark, parts_dir)
    header = ",".join(rejected.columns) + CSV_DIALECT["lineSep"]
    concat_parts = partial(
        _concat_part_files,
        qualify_path(spark, parts_dir),
        qualify_path(spark, version),
        header,
    )
    spark.range(0, len(load_dirs), numPartitions=len(load_dirs)).foreach(
        lambda row: concat_parts(load_dirs[row.id])
    )


def _concat_part_files(parts: str, version: str, header: str, load: str) -> None:
    """Concatenate a load's part files in partition (range) order into a temp file, then rename it once complete."""
    (source_fs, parts), (target_fs, version) = open_folder(parts), open_folder(version)
    part_files = [
        part
        for part in source_fs.get_file_info(fs.FileSelector(f"{parts}/{load}"))
        if part.extension == "csv"
    ]
    temp_path = f"{version}/_{uuid4().hex}"
    with target_fs.open_output_stream(temp_path) as output_stream:
        output_stream.write(header.encode())
        for part in sorted(
            part_files, key=lambda part: int(part.base_name.split("-")[1])
        ):
            with source_fs.open_input_stream(part.path) as input_stream:
                shutil.copyfileobj(input_stream, output_stream)
    target_fs.move(temp_path, f"{version}/{load.replace('=', '-')}.csv")


def read_rejection_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.schema(REJECTION_SCHEMA).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(current_version(spark, folder))


def export_rejection_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected lines as CSV files in a new folder under `out_dir` and read them back.

    `reasons` contains the failed rules or UNREADABLE, and `valor` is the payload exactly as staged.
    """
    folder = out_dir or scratch_folder(spark)
    write_rejection_files(rejections(scan_staged_lines(spark, data_dir)), folder)
    return read_rejection_files(spark, folder)
