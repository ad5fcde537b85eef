"""Parse staged payloads into typed adjustment lines.

A *candidate* is a staged row that belongs to a load, is not withdrawn and has a user-code cell that
is not a header. It is *unreadable* if any of its numbers or dates fails to parse; otherwise it
becomes a *typed line*. Parsing is the most expensive step of every job, so callers that reuse the
lines should use one of the `materialize_` functions, which parse them only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, month, when, year

from cotejo.functions.cells import clean
from cotejo.operators.extract import (
    READABLE,
    Kind,
    is_unreadable,
    kind_of,
    with_cells,
    with_typed_values,
)
from cotejo.plans.layout import (
    ACTIVE,
    ADJUSTMENT_FIELDS,
    HEADERS,
    LINE_COLUMNS,
    LINE_ID,
    STAGED_COLUMNS,
    USER,
    columns_of,
)
from cotejo.plans.loads import active_loads, filter_by_load_ids, read_loads
from cotejo.sources.scratch import materialize, materialize_with_ids
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

UNREADABLE = "UNREADABLE"


def is_active_line() -> Column:
    """Check that a staged row has not been withdrawn. A null status counts as active."""
    return isnull("estado") | (col("estado") == ACTIVE)


def is_data_row() -> Column:
    """Check that the raw user-code cell is neither null nor a header. Blank or padded values pass."""
    return col(USER) != HEADERS[USER]


def with_billing_month(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "anio": year("nov_fec_ini_facturacion"),
            "mes": month("nov_fec_ini_facturacion"),
        }
    )


def candidate_cells(staged: DataFrame) -> DataFrame:
    """Return the candidate rows with the raw text of their 20 cells."""
    active_rows = staged.filter(isnotnull("load_id") & is_active_line())
    return with_cells(active_rows, "valor", ADJUSTMENT_FIELDS).filter(is_data_row())


def candidate_lines(staged: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the candidate rows with their staged columns, typed values and `readable` flag.

    `date_formats` are accepted in addition to the year-first formats.
    """
    return with_billing_month(
        with_typed_values(candidate_cells(staged), ADJUSTMENT_FIELDS, date_formats)
    )


def readable(candidates: DataFrame) -> DataFrame:
    """Return the candidates that parsed successfully, as typed lines."""
    return candidates.filter(READABLE).select(*LINE_COLUMNS)


def select_unreadable(candidates: DataFrame) -> DataFrame:
    """Return the candidates that failed to parse, exactly as they were staged."""
    return candidates.filter(~col(READABLE)).select(*STAGED_COLUMNS)


def parse_lines(staged: DataFrame) -> DataFrame:
    """Parse staged rows into typed lines without materializing them, for single-pass use."""
    return readable(candidate_lines(staged))


def materialize_lines(staged: DataFrame, *columns: str) -> DataFrame:
    """Materialize the typed lines, optionally limited to `columns`, as a scratch table with a `row_id`."""
    return materialize_with_ids(parse_lines(staged).select(*(columns or LINE_COLUMNS)))


def drop_readable_payloads(candidates: DataFrame) -> DataFrame:
    """Null out the large payload on readable lines. Unreadable lines keep it for quarantine."""
    return candidates.withColumn("valor", when(~col(READABLE), col("valor")))


def materialize_candidates(
    staged: DataFrame, ids: DataFrame | None = None, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Materialize the candidates of all loads, or only those in `ids`, as a scratch table.

    Readable and unreadable rows go to separate files, so `readable` and `select_unreadable` each scan only their own.
    """

    def parse(df: DataFrame) -> DataFrame:
        return drop_readable_payloads(candidate_lines(df, date_formats))

    return materialize(
        parse(staged) if ids is None else read_loads(staged, ids, parse),
        split_by=READABLE,
    )


def find_unreadable_cells(staged: DataFrame) -> DataFrame:
    """Return one row for each non-blank number or date cell of a candidate that fails to parse."""
    typed_columns = [*columns_of(Kind.NUMBER), *columns_of(Kind.DATE)]
    cells = candidate_cells(staged).unpivot(
        list(LINE_ID), typed_columns, "field_name", "raw_text"
    )
    cells = cells.withColumn(
        "expected_type", kind_of(col("field_name"), ADJUSTMENT_FIELDS)
    )
    return cells.filter(is_unreadable(clean("raw_text"), col("expected_type")))


def typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable adjustment lines of all loads, with cleaned and typed columns.

    Duplicates are kept and the load catalog is not checked. `anio` and `mes` hold the billing year and month.
    """
    return parse_lines(scan_staged_lines(spark, data_dir))


def typed_lines_of_active_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed lines of active loads, parsing before the catalog join to avoid shuffling payloads."""
    staged = scan_staged_lines(spark, data_dir)
    return filter_by_load_ids(
        parse_lines(staged),
        active_loads(scan_load_catalog(spark, data_dir)),
        like=staged,
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every number or date cell that would make its load's audit fail, with its raw text."""
    return find_unreadable_cells(scan_staged_lines(spark, data_dir))
