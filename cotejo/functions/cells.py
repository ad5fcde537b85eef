"""Strict parsing of the text cells of an uploaded line.

Spark's built-in casts are too lenient for an audit: they accept `2024` as a date and ignore a
trailing tab. Each parser here validates the format first and returns null for anything else, so
malformed input cannot fail a job.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DecimalType

NUMBER = DecimalType(18, 6)

PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
SCIENTIFIC_NUMBER = PLAIN_NUMBER + r"[eE][+-]?[0-9]++"

_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DASHED_DATE = _YEAR + r"-[0-9]{1,2}-[0-9]{1,2}(?: " + _TIME + ")?"
SLASHED_DATE = _YEAR + r"/[0-9]{1,2}/[0-9]{1,2}"
COMPACT_DATE = _YEAR + r"[0-9]{4}"
_DATE_PARTS = {"year": _YEAR, "month": "[0-9]{1,2}", "day": "[0-9]{1,2}"}


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, the anchor used here does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def clean(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty. Tabs and non-breaking spaces are preserved."""
    return null_if_empty(trim(text))


def to_number(text: Column) -> Column:
    """Parse cleaned text as a decimal with scale 6, returning null if it is malformed or overflows."""
    return when(full_match(text, PLAIN_NUMBER), text.try_cast(NUMBER)).when(
        full_match(text, SCIENTIFIC_NUMBER), _scientific_to_number(text)
    )


def _scientific_to_number(text: Column) -> Column:
    """Parse scientific notation. Extreme exponents bypass the cast, which would try to expand every digit."""
    exponent = regexp_extract(text, "[eE](.+)", 1).cast("double")
    max_exponent = length(text) + NUMBER.precision
    rounds_to_zero = text.rlike(r"\A[^1-9]*[eE]") | (exponent < -max_exponent)
    return when(rounds_to_zero, lit(0).cast(NUMBER)).when(
        exponent <= max_exponent, text.try_cast(NUMBER)
    )


def to_date(text: Column, further_forms: Sequence[str] = ()) -> Column:
    """Parse cleaned text as a date, returning null for invalid dates and unsupported formats.

    Year-first formats are always tried, then `further_forms` (e.g. "day/month/year"). The first valid date is used.
    """
    year_first = (
        when(full_match(text, DASHED_DATE), text)
        .when(full_match(text, SLASHED_DATE), translate(text, "/", "-"))
        .when(
            full_match(text, COMPACT_DATE),
            regexp_replace(text, "(....)(..)(..)", "$1-$2-$3"),
        )
    )
    fallbacks = (
        when(
            full_match(text, pattern),
            regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in map(_date_pattern, further_forms)
    )
    return coalesce(
        *(candidate.try_cast("date") for candidate in (year_first, *fallbacks))
    )


def _date_pattern(form: str) -> str:
    tokens = re.split("(year|month|day)", form)
    if sorted(tokens[1::2]) != sorted(_DATE_PARTS) or not all(tokens[2:-1:2]):
        raise ValueError(
            f"A date form names day, month and year once each, with separators between; got {form!r}"
        )
    groups = {part: f"(?<{part}>{digits})" for part, digits in _DATE_PARTS.items()}
    return "".join(groups.get(token, re.escape(token)) for token in tokens)
