"""Read input tables with explicit schemas from `<data_dir>/<name>.parquet`.

A table may be a single file or a directory, optionally partitioned. The audit's inputs have no key
constraints: any column may be null and any row may be duplicated. Set `spark.cotejo.table.<name>`
to override a table's location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cotejo import settings
from cotejo.sources.stored import StoredTable, by_id_range

SCHEMAS = {
    "load_fields": "load_id bigint, linea bigint, valor string, estado int",
    "loads": (
        "load_id bigint, nombre_archivo string, estado int, remitente_id bigint, fecha_carga timestamp_ntz"
    ),
    "affiliate_updates": (
        "codigo string, cod_tip_id_ben string, id_ben string, dias_laborados int, iva decimal(7,4), "
        "tipo_novedad string, fecha_novedad date, justificacion string"
    ),
    "audit_requests": "request_id bigint, p_load_id bigint, tol_montos decimal(18,6), tol_dias int",
    "upload_lines": "load_id bigint, linea bigint, texto string",
    "line_corrections": (
        "correction_id bigint, load_id bigint, linea bigint, accion string, valor string, estado int, "
        "fecha_correccion timestamp_ntz"
    ),
    "line_reviews": "review_id bigint, load_id bigint, linea bigint, rechazada int",
    "geo_codes": "ser_dpto string, ser_ciudad string, nombre_ciudad string",
    "rule_catalog": "rule_name string, rule_kind string, field_names array<string>, args array<string>",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if location := settings.table_location(spark, table_name):
        return cast_to_schema(read_location(spark, location), table_name)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read `location` as a `StoredTable` or plain Parquet, or as a catalog table if it contains no slash."""
    if "/" not in location:
        return spark.table(location)
    stored_table = StoredTable(spark, location, by_id_range("load_id"))
    return (
        stored_table.read() if stored_table.exists() else spark.read.parquet(location)
    )


def cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the schema columns present in an external input, such as a database table, and cast to the declared types.

    Amounts are exact only with these types: a double or wider decimal tax rate can cause one-cent rounding errors.
    """
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name in df.columns
    ]
    return df.select([df[field.name].cast(field.dataType) for field in fields])


def scan_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table, which has one JSON payload per line of every uploaded file."""
    return read_table(spark, data_dir, "load_fields")


def scan_load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of uploaded files, with their names, statuses, senders and upload times."""
    return read_table(spark, data_dir, "loads")


def scan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reported member updates, including identity documents and tax rates."""
    return read_table(spark, data_dir, "affiliate_updates")
