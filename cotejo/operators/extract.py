"""Parse JSON payloads into typed columns according to a list of field definitions."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline_outer,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from cotejo.functions.caching import per_application
from cotejo.functions.cells import clean, to_date, to_number
from cotejo.functions.payloads import (
    object_entries,
    needs_markers,
    parse_in_envelope,
    extract_single_object,
    strip_markers,
)
from cotejo.operators.rules import all_of

READABLE = "readable"

_MARKED = "_marked"
_PARSED = "_parsed"


class Kind(StrEnum):
    TEXT = "text"
    NUMBER = "number"
    DATE = "date"


READERS = {Kind.NUMBER: to_number, Kind.DATE: to_date}


@dataclass(frozen=True)
class Field:
    """A field definition: output column name, top-level payload key and data type."""

    column: str
    key: str
    kind: Kind = Kind.TEXT


def once(struct_col: Column, names: Sequence[str]) -> Column:
    """Expand a struct into the columns `names`, evaluating it only once per row.

    Predicate pushdown inlines a projected expression into every filter on it, which would parse a payload
    several times. Wrapping the expression in a generator prevents this.
    """
    return inline_outer(array(struct_col)).alias(*names)


def with_cells(df: DataFrame, payload: str, fields: tuple[Field, ...]) -> DataFrame:
    """Add each field as a raw string. Duplicate keys use the last value; non-object payloads yield all nulls."""
    marked, envelope, record = _parsing_expressions(payload, fields)
    parsed = (
        df.withColumn(_MARKED, marked)
        .withColumn(_PARSED, envelope)
        .withColumn(_PARSED, record)
    )
    return parsed.select(
        *df.columns, once(col(_PARSED), [field.column for field in fields])
    )


@per_application
def _parsing_expressions(
    payload: str, fields: tuple[Field, ...]
) -> tuple[Column, Column, Column]:
    schema = StructType([StructField(field.key, StringType()) for field in fields])
    marked = col(_MARKED)
    record = extract_single_object(col(_PARSED))
    unmarked_record = when(marked, strip_markers(record, schema)).otherwise(record)
    return (
        needs_markers(col(payload)),
        parse_in_envelope(col(payload), marked, schema),
        unmarked_record,
    )


def with_entries(df: DataFrame, payload: str, name: str) -> DataFrame:
    """Add the payload's top-level entries as raw (`key`, `value`) strings, or null if it is not a JSON object."""
    schema = MapType(StringType(), StringType())
    marked = col(_MARKED)
    flagged = df.withColumn(_MARKED, needs_markers(col(payload)))
    parsed = flagged.withColumn(
        _PARSED, parse_in_envelope(col(payload), marked, schema)
    )
    return parsed.select(
        *df.columns,
        once(
            struct(object_entries(extract_single_object(col(_PARSED)), marked)), [name]
        ),
    )


def with_typed_values(
    raw_df: DataFrame, fields: tuple[Field, ...], date_forms: Sequence[str] = ()
) -> DataFrame:
    """Clean and cast raw values, adding a `readable` flag for whether all non-null numbers and dates parsed."""
    cleaned, arrays, typed = _casting_expressions(fields, tuple(date_forms))
    cast_cols = {field.column for field in fields if field.kind in READERS}
    passthrough_cols = [name for name in raw_df.columns if name not in cast_cols]
    return (
        raw_df.withColumns(cleaned).withColumns(arrays).select(*passthrough_cols, typed)
    )


@per_application
def _casting_expressions(
    fields: tuple[Field, ...], date_forms: tuple[str, ...]
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Build the three projections used by `with_typed_values`.

    Each parser is mapped over an array of its input columns. With one expression per field, the generated
    method exceeds the JVM's JIT compilation limit and runs much slower.
    """
    arrays, values = {}, {}
    for kind, parser in (
        READERS | {Kind.DATE: lambda text: to_date(text, date_forms)}
    ).items():
        if names := [field.column for field in fields if field.kind == kind]:
            arrays[f"_{kind}s"] = transform(array(names), parser)
            values |= {
                name: get(f"_{kind}s", index) for index, name in enumerate(names)
            }
    all_parsed = all_of(
        [
            lit(True),
            *(isnull(name) | value.isNotNull() for name, value in values.items()),
        ]
    )
    cleaned = {field.column: clean(field.column) for field in fields}
    return (
        cleaned,
        arrays,
        once(struct(*values.values(), all_parsed), [*values, READABLE]),
    )


def is_unreadable(text: Column, kind: Column) -> Column:
    """Check whether cleaned text is non-null but fails to parse as the number or date that `kind` requires."""
    parse_failed = lit(False)
    for parser_kind, parser in READERS.items():
        parse_failed = when(kind == parser_kind.value, parser(text).isNull()).otherwise(
            parse_failed
        )
    return text.isNotNull() & parse_failed


def kind_of(field_name: Column, fields: Sequence[Field]) -> Column:
    """Map a column of field names to their `Kind` values, defaulting to text."""
    kind = lit(Kind.TEXT.value)
    for parser_kind in READERS:
        names = [field.column for field in fields if field.kind == parser_kind]
        kind = when(field_name.isin(names), parser_kind.value).otherwise(kind)
    return kind
