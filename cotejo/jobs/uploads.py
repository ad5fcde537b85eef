"""Parse uploaded CSV text and stage it as JSON lines for the audit."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)

from cotejo.functions.delimited import split_cells
from cotejo.jobs.backfill import AuditTables
from cotejo.operators.extract import with_entries
from cotejo.operators.groups import first_per_key
from cotejo.operators.joins import lookup
from cotejo.plans.layout import ACTIVE, LINE_ID
from cotejo.plans.loads import load_ids
from cotejo.plans.members import MemberSources
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import read_table

BYTE_ORDER_MARK = "\ufeff"

# Spreadsheet exports have amounts rounded to whole units and day-first dates.
SPREADSHEET_TOLERANCE = Decimal("0.50")
SPREADSHEET_DATE_FORMS = ("day/month/year",)


def _split_upload_line(text: Column) -> Column:
    return when(col("semicolons"), split_cells(text, ";")).otherwise(
        split_cells(text, ",")
    )


def extract_file_headers(uploads: DataFrame) -> DataFrame:
    """Parse each load's first line as its header (null if malformed) and find the last index of each column name."""
    text = regexp_replace("texto", rf"\A{BYTE_ORDER_MARK}", "")
    header = col("header")
    last_positions = transform(
        array_distinct(header),
        lambda name: (size(header) - array_position(reverse(header), name)).cast("int"),
    )
    return (
        first_per_key(uploads, ["load_id"], ["linea"])
        .withColumn("semicolons", text.contains(";"))
        .select(
            "load_id",
            col("linea").alias("header_linea"),
            "semicolons",
            _split_upload_line(text).alias("header"),
        )
        .withColumn("positions", last_positions)
    )


def with_payloads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploaded lines and add their JSON payload as `valor`, which is null for malformed lines."""
    lines = lookup(
        uploads.distinct(), extract_file_headers(uploads), ["load_id"], like=uploads
    )
    is_header = col("linea") == col("header_linea")
    lines = lines.withColumn(
        "cells",
        when(is_header, col("header")).otherwise(_split_upload_line(col("texto"))),
    )
    entries = transform(
        "positions", lambda i: struct(get("header", i), get("cells", i))
    )
    is_valid = isnotnull("cells") & (size("cells") == size("header"))
    return lines.select(
        *LINE_ID,
        "texto",
        when(is_valid, to_json(map_from_entries(entries))).alias("valor"),
    )


class UploadStaging:
    """The staging table for uploads and the quarantine table for their malformed lines."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.staging = StoredTable(spark, f"{out_dir}/staging", by_id_range("load_id"))
        self.quarantine = StoredTable(
            spark, f"{out_dir}/bad_upload_lines", by_id_range("load_id")
        )

    def stage(self, uploads: DataFrame) -> None:
        """Stage complete files, overwriting any existing rows for the same loads."""
        with scratch_scope(uploads.sparkSession):
            lines = materialize(with_payloads(uploads))
            ids = load_ids(uploads)
            valid_lines = lines.filter(isnotnull("valor")).select(
                *LINE_ID, "valor", lit(ACTIVE).alias("estado")
            )
            self.staging.replace(ids, valid_lines)
            self.quarantine.replace(ids, lines.filter(isnull("valor")).drop("valor"))


def stage_uploaded_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage uploaded CSV lines using each file's header, and return one row per staged cell.

    The delimiter is a semicolon if the header contains one, and a comma otherwise. Lines with malformed quoting
    or the wrong number of cells are quarantined. A malformed header quarantines the entire file.
    """
    tables = UploadStaging(spark, out_dir or scratch_folder(spark))
    tables.stage(read_table(spark, data_dir, "upload_lines"))
    staged = with_entries(tables.staging.read(), "valor", "entries")
    return staged.select(*LINE_ID, inline("entries").alias("json_key", "json_value"))


def audit_uploads(
    uploads: DataFrame,
    members: MemberSources,
    staging: UploadStaging,
    tables: AuditTables,
) -> None:
    """Stage complete files, then audit them from the staging table, overwriting their loads in every output table."""
    staging.stage(uploads)
    with scratch_scope(uploads.sparkSession):
        tables.audit(staging.staging.read(), members, load_ids(uploads))


def audit_uploaded_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: Decimal = SPREADSHEET_TOLERANCE,
    date_forms: Sequence[str] = SPREADSHEET_DATE_FORMS,
) -> DataFrame:
    """Audit raw CSV uploads end to end and write the report, using spreadsheet tolerance and date format defaults.

    Previously staged lines are used only for the roster. Malformed CSV lines and lines the audit cannot parse go to
    separate quarantine tables.
    """
    out_dir = out_dir or scratch_folder(spark)
    uploads = read_table(spark, data_dir, "upload_lines")
    tables = AuditTables(spark, out_dir, tolerance, date_forms)
    audit_uploads(
        uploads,
        MemberSources.scan(spark, data_dir),
        UploadStaging(spark, out_dir),
        tables,
    )
    return tables.report.read()
