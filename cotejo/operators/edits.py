"""Fuzzy join on strings that are one edit apart, without an all-pairs comparison.

Each string is expanded into blocking keys: the string with a wildcard at one position, or an exact
variant of it. Strings that share a key are within one edit of each other, so the cost scales only with
the input and output sizes, even when all strings share a prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    reverse,
    sequence,
    substr,
    when,
    xxhash64,
)

from cotejo.operators.joins import lookup
from cotejo.sources.scratch import ROW_ID


def _prefix_before(text: Column, pos: Column) -> Column:
    return F.left(text, pos - 1)


def _transpose_adjacent(text: Column, pos: Column) -> Column:
    return concat(
        _prefix_before(text, pos),
        reverse(substr(text, pos, lit(2))),
        substr(text, pos + 2),
    )


def _wildcard_hash(prefix: Column, suffix: Column) -> Column:
    return xxhash64(length(prefix), prefix, suffix)


def _exact_hash(text: Column) -> Column:
    return xxhash64(lit(-1), text)


def _explode_positions(
    df: DataFrame, text: Column, other_df: DataFrame, other_text: Column
) -> DataFrame:
    """Explode each string into one row per position, keeping only lengths within one of a length in `other_df`."""
    candidate_length = explode(sequence(length(other_text) - 1, length(other_text) + 1))
    lengths = other_df.select(candidate_length.alias("length")).distinct()
    comparable = lookup(
        df.withColumn("length", length(text)), lengths, ["length"], "left_semi"
    )
    return comparable.withColumn("at", explode(sequence(lit(1), col("length") + 1)))


def one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Pair rows whose strings differ by one insertion, deletion, substitution or adjacent transposition.

    Both sides must be materialized with a `row_id`, contain no duplicate strings, and share no other column.
    Blocking keys are shuffled as hashes with that ID, so long strings are not copied once per position.
    The few candidate pairs are then verified against the original strings.
    """
    pos = col("at")
    left_text = col(left_col)
    right_text = col(right_col)
    prefix = _prefix_before(left_text, pos)
    suffix_from = substr(left_text, pos)
    suffix_after = substr(left_text, pos + 1)
    left_keys = array(
        _wildcard_hash(prefix, suffix_after),
        _wildcard_hash(prefix, suffix_from),
        _exact_hash(concat(prefix, suffix_after)),
        _exact_hash(_transpose_adjacent(left_text, pos)),
    )
    wildcard_key = _wildcard_hash(
        _prefix_before(right_text, pos), substr(right_text, pos + 1)
    )
    right_key = when(pos <= length(right_text), wildcard_key).otherwise(
        _exact_hash(right_text)
    )

    left = left.withColumnRenamed(ROW_ID, "left_id")
    right = right.withColumnRenamed(ROW_ID, "right_id")
    probes = _explode_positions(left, left_text, right, right_text).select(
        "left_id", "at", explode(left_keys).alias("form")
    )
    index = _explode_positions(right, right_text, left, left_text).select(
        "right_id", right_key.alias("form")
    )
    candidates = (
        probes.join(index, "form")
        .groupBy("left_id", "right_id")
        .agg(F.min("at").alias("at"))
    )
    is_match = (left_text != right_text) & (
        (levenshtein(left_text, right_text, 1) == 1)
        | (_transpose_adjacent(left_text, pos) == right_text)
    )
    return (
        candidates.join(left, "left_id")
        .join(right, "right_id")
        .filter(is_match)
        .drop("left_id", "right_id", "at")
    )
