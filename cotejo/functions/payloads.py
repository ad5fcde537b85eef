"""Strict, lossless parsing of JSON payloads.

Spark's parser stops after the first value, continues past some errors, converts unquoted decimals to doubles
and rejects very long keys. Each payload is therefore parsed inside an envelope that has an end marker and captures
parse errors. In the few affected payloads, numbers and long keys are first encoded as strings with markers.
Markers are randomly generated for each run, so they do not collide with payload content.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_JSON_OPTIONS,
}

_END, _NUMBER_OPENS, _NUMBER_CLOSES, _MOVED_KEY, _MOVED_VALUE = (
    uuid4().hex for _ in range(5)
)
_CORRUPT_RECORD_COLUMN = "malformed"

# Well below the parser's limit of 50,000 characters in a key.
_LONG_KEY_THRESHOLD = 20_000
_STRING_PART = r'(?:[^"\\]|\\.)'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})(?!\s*+:)'
_NEXT_LONG_KEY = rf'\G((?:"{_STRING_PART}{{0,{_LONG_KEY_THRESHOLD}}}+"|{_STRING}(?!\s*+:)|[^"]++)*+)({_STRING})'
_NORMALIZABLE_VALUE = r"\s*+(?:[\[{]|-0|-?[0-9]++[.eE]|-?[0-9]{19})"
# Skipping from colon to colon is about twice as fast as searching for a colon followed by a normalizable value.
_MAY_BE_NORMALIZED = rf"\A(?:(?>[^:]*):(?!{_NORMALIZABLE_VALUE}))*+(?>[^:]*):"


def may_have_key(payload: Column, key: str) -> Column:
    """Check for a key cheaply, without parsing. False only if it is absent in both literal and escaped form.

    The key must consist of ASCII letters, digits and underscores.
    """
    found = payload.contains(key)
    for escape_prefix in sorted({f"\\u{ord(char):04x}"[:-1] for char in key}):
        found = found | payload.contains(escape_prefix)
    return found


def needs_markers(payload: Column) -> Column:
    """Check cheaply whether raw text may need markers. False only if parsing preserves every key and value."""
    return (octet_length(payload) > _LONG_KEY_THRESHOLD) | payload.rlike(
        _MAY_BE_NORMALIZED
    )


def parse_in_envelope(
    payload: Column, use_markers: Column, schema: StructType | MapType
) -> Column:
    """Parse the payload and an end marker for `extract_single_object`. `use_markers` is `needs_markers(payload)`.

    The marker is a key with a null value, because the parser processes every field of `schema` for each object.
    """
    encoded = regexp_replace(
        payload, _NEXT_NUMBER, f'$1"{_NUMBER_OPENS}$2\\{_NUMBER_CLOSES}"'
    )
    encoded = regexp_replace(
        encoded, _NEXT_LONG_KEY, f'$1"{_MOVED_KEY}":$2,"{_MOVED_VALUE}"'
    )
    prefix = lit(f'{{"{_END}":{{"":')
    suffix = lit(f',"{_END}":null}}}}')
    return _parse_envelope(
        concat(prefix, when(use_markers, encoded).otherwise(payload), suffix), schema
    )


def _parse_envelope(envelope_json: Column, schema: StructType | MapType) -> Column:
    envelope_schema = (
        StructType()
        .add(_END, MapType(StringType(), schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    return from_json(
        envelope_json,
        envelope_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def extract_single_object(envelope: Column) -> Column:
    """Extract the payload from a `parse_in_envelope` result; null unless it was exactly one JSON object."""
    content = envelope[_END]
    # A valid value can be too deeply nested to serialize, so confirm each error by reparsing without reading values.
    is_valid = _parse_envelope(
        envelope[_CORRUPT_RECORD_COLUMN], StructType().add(_END, StringType())
    )[_CORRUPT_RECORD_COLUMN].isNull()
    return when(
        (size(content) == 2) & map_contains_key(content, _END) & is_valid, content[""]
    )


def object_entries(parsed: Column, has_markers: Column) -> Column:
    """Return the (key, value) pairs of an object parsed as a map, preserving order and duplicate keys."""
    entries = map_entries(parsed)

    def restore_long_key(entry: Column, index: Column) -> Column:
        key = when(
            entry["key"] == _MOVED_VALUE, get(entries, index - 1)["value"]
        ).otherwise(entry["key"])
        return struct(key.alias("key"), entry["value"].alias("value"))

    restored = F.filter(
        transform(entries, restore_long_key), lambda entry: entry["key"] != _MOVED_KEY
    )
    return when(
        has_markers,
        strip_markers(restored, "array<struct<key: string, value: string>>"),
    ).otherwise(entries)


def strip_markers(parsed: Column, schema: DataType | str) -> Column:
    """Remove the markers from all strings in one pass, along with the quotes they added to nested values."""
    quote = r'\\"'
    number_markers = f"(?:{quote})?{_NUMBER_OPENS}|{_NUMBER_CLOSES}(?:{quote})?"
    key_markers = f"{quote}{_MOVED_KEY}{quote}:|,{quote}{_MOVED_VALUE}{quote}"
    return from_json(
        regexp_replace(to_json(parsed), f"{number_markers}|{key_markers}", ""),
        schema,
        _STRICT_JSON_OPTIONS,
    )
