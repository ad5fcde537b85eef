"""Text patterns and numeric buckets for grouping similar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, regexp_replace, signum, when

# Maps each placeholder symbol to the character class it represents in a text shape.
CHARACTER_CLASSES = {"A": "[A-Z]", "a": "[a-z]", "9": "[0-9]"}


def text_shape(text: Column) -> Column:
    """Collapse each run of uppercase letters, lowercase letters or digits to one symbol: `U0042-b` becomes `A9-a`."""
    for symbol, char_class in CHARACTER_CLASSES.items():
        text = regexp_replace(text, f"{char_class}+", symbol)
    return text


def magnitude(number: Column | str) -> Column:
    """Bucket a number by power of two, preserving its sign: (-1, 1) maps to 0 and [4, 8) maps to 4."""
    abs_value = F.abs(number)
    return (
        signum(number)
        * when(abs_value >= 1, F.pow(2, floor(log2(abs_value)))).otherwise(0)
    ).cast("bigint")
