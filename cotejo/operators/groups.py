"""Group counts, deduplication by key and range expansion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from cotejo.operators.hot_keys import find_hot_keys
from cotejo.operators.joins import fits_broadcast, split_by_bloom_filter

_GROUP = "_group"
_HASH = "_hash"
_RANK = "_rank"
_BLOCK = "_block"
_BLOCK_SIZE = 65_536


def with_group_size(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the row count of each `keys` group, treating nulls as equal. `df` should be materialized.

    Regular groups are counted with a window, in one shuffle. Hot groups are aggregated and their counts,
    one per hot key, are broadcast back, so their rows are not shuffled.
    For a large table, key hashes are counted first so that single-row groups can skip the shuffle too.
    """
    if fits_broadcast(df):
        return _with_skew_aware_count(df, keys, name)
    hashed = df.withColumn(_HASH, xxhash64(*keys))
    duplicate_hashes = hashed.groupBy(_HASH).count().filter(col("count") > 1)
    candidates, unique = (
        part.drop(_HASH)
        for part in split_by_bloom_filter(hashed, duplicate_hashes, [_HASH])
    )
    return _with_skew_aware_count(candidates, keys, name).unionByName(
        unique.withColumn(name, lit(1).cast("long"))
    )


def _with_skew_aware_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    group_size = count("*").over(Window.partitionBy(*keys))
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df.withColumn(name, group_size)
    hot_counts = (
        hot_keys.only(df)
        .groupBy(*keys)
        .agg(struct(*keys).alias(_GROUP), count("*").alias(name))
    )
    hot_rows = df.join(
        broadcast(hot_counts.drop(*keys)), struct(*keys) == col(_GROUP)
    ).drop(_GROUP)
    return hot_keys.without(df).withColumn(name, group_size).unionByName(hot_rows)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the `order` columns for each key. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in order])


def explode_range(df: DataFrame, name: str, start: Column, end: Column) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive. Long ranges are repartitioned in blocks."""
    is_long = end - start >= _BLOCK_SIZE
    blocks = df.filter(is_long).withColumn(
        _BLOCK, explode(sequence(start, end, lit(_BLOCK_SIZE)))
    )
    block_values = sequence(_BLOCK, least(col(_BLOCK) + (_BLOCK_SIZE - 1), end))
    exploded_blocks = (
        blocks.repartition(*blocks.columns)
        .withColumn(name, explode(block_values))
        .drop(_BLOCK)
    )
    return (
        df.filter(~is_long)
        .withColumn(name, explode(sequence(start, end)))
        .unionByName(exploded_blocks)
    )
