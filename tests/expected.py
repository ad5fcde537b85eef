"""Run each query's reference SQL in DuckDB and compare the results with Spark's."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cotejo import sql_specs
from cotejo.sources.tables import SCHEMAS


class ExpectedResults:
    """Compute and cache reference SQL results for the tables in a data directory."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self._db = duckdb.connect()
        for table in SCHEMAS:
            self._db.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")

    def table(self, name: str) -> pa.Table:
        for query_name in (*sql_specs.resolve_dependencies(name), name):
            self._db.sql(
                f"CREATE TABLE IF NOT EXISTS {query_name} AS {sql_specs.statements()[query_name]}"
            )
        return self._db.table(name).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def check(self, name: str, actual: pa.Table) -> None:
        """Assert that column names, types and rows match the reference result, ignoring row order."""
        expected = self.table(name)
        assert _get_column_types(actual) == _get_column_types(expected), set(
            _get_column_types(actual)
        ) ^ set(_get_column_types(expected))
        assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return list(zip(table.schema.names, table.schema.types))


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Round floats to nine decimal places, rename columns by position and sort the rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        pc.round(column, 9) if pa.types.is_floating(column.type) else column
        for column in table.columns
    ]
    names = [str(position) for position in range(len(columns))]
    return pa.table(columns, names).sort_by([(name, "ascending") for name in names])


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(
        zip(*(column.to_pylist() for column in _normalize_table(data).columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert actual_table.equals(expected_table), _format_row_diff(
        to_multiset(actual_table), to_multiset(expected_table)
    )


def _format_row_diff(actual: Counter, expected: Counter) -> str:
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    return f"{len(unexpected)} surplus: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"
