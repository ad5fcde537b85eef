"""Builders for small test inputs. All people, documents and amounts are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cotejo.plans.layout import HEADERS
from cotejo.sources.tables import SCHEMAS

ABSENT = object()

VALID_CELLS = {
    "tit_tipo_id": "CC",
    "tit_id": "100",
    "ben_tipo_id": "TI",
    "ben_id": "200",
    "nov_grupo_etario": "0-17",
    "nov_tipo": "AJE_POS",
    "nov_dias_cobrados": "10",
    "nov_valor_prima_dia": "100.00",
    "nov_valor_prorrateo": "1000.00",
    "nov_descuento": "-100.00",
    "nov_valor_con_dcto": "900.00",
    "nov_iva": "171.00",
    "nov_valor_neto": "1071.00",
    "nov_fec_ini_periodo": "2024-03-01",
    "nov_fec_fin_periodo": "2024-03-10",
    "nov_fec_ini_facturacion": "2024-03-01",
    "nov_fec_fin_facturacion": "2024-03-31",
    "cod_usuario": "U1",
    "ser_dpto": "05",
    "ser_ciudad": "001",
}


def payload(**overrides: object) -> str:
    """Build a valid adjustment payload (19% tax), then apply overrides. Pass `ABSENT` to omit a field."""
    cells = VALID_CELLS | overrides
    return json.dumps(
        {HEADERS[name]: cell for name, cell in cells.items() if cell is not ABSENT},
        ensure_ascii=False,
    )


def make_roster_payload(user: str | None, kind: str | None, number: str | None) -> str:
    return json.dumps({"CODIGO": user, "COD_TIP_ID_BEN": kind, "ID_BEN": number})


def update(
    user: str = "U1", kind: str = "TI", number: str = "200", rate: str | None = "19"
) -> tuple:
    return (
        user,
        kind,
        number,
        30,
        rate and Decimal(rate),
        "INGRESO",
        date(2024, 1, 1),
        "made up",
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or input table name, filling missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables (empty by default), using small row groups so scans span multiple tasks."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            folder / f"{name}.parquet",
            row_group_size=100,
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
