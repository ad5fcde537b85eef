"""Equi-joins that handle key skew on either side.

A table is broadcast only if its estimated size is within the session's broadcast threshold. Otherwise
it is shuffled, with hot keys salted. Adaptive query execution alone is not enough: it cannot split a
join whose other side comes directly from an aggregation, nor the right side of a left join.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from cotejo import settings
from cotejo.operators.hot_keys import HotKeys, find_hot_keys
from cotejo.sources.scratch import materialize

# Right-side rows multiply the left rows they match, so their keys count as hot at a fraction of the usual threshold.
RIGHT_SIDE_WEIGHT = 15

# Maximum Bloom filter size in 64-bit words. With four million keys, the false positive rate is about 1 in 30.
SIEVE_WORDS = 1 << 19
BLOOM_BITS_PER_KEY = 4

_WORD = "_word"
_BITS = "_bits"
_LEFT_SALT = "_row_slice"
_RIGHT_SALT = "_partner_slice"
_MATCHED = "_matched"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


class SkewAwareJoins:
    """Chain joins onto `rows` using the same keys, sharing one salting step and one shuffle.

    A shuffle join samples the keys first, which reads `rows` a second time. If that is expensive, either pass
    a materialized table with a similar key distribution as `like`, or set `store` to materialize before sampling.
    Null keys never match.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        like: DataFrame | None = None,
        store: bool = False,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._like = rows if like is None else like
        self._store = store
        self._sampled = False
        self._hot: HotKeys | None = None

    def lookup(self, right: DataFrame, how: str = "left") -> Self:
        """Left, inner, semi or anti join to a table with few rows per key."""
        if not self._broadcast(right, how):
            right, keys = self._salted(right)
            self._rows = self._rows.join(right, keys, how)
        return self

    def fan_out(self, right: DataFrame, how: str = "left") -> Self:
        """Left or inner join to a materialized table with any number of rows per key.

        A key that is hot on both sides is salted on both, so each pair of left and right salt buckets is
        joined in its own task. Hot keys on the right therefore force a shuffle even if the table is small
        enough to broadcast, since a broadcast would compute their whole product in the task reading the left rows.
        """
        hot_keys = find_hot_keys(
            right.dropna(subset=self._keys), self._keys, RIGHT_SIDE_WEIGHT
        )
        if hot_keys is None:
            return self.lookup(right, how)
        right, keys = self._salted(
            hot_keys.split(right, _RIGHT_SALT).withColumn(_MATCHED, lit(True))
        )
        join_keys = [*keys, _RIGHT_SALT]
        num_tasks = settings.shuffle_partitions(right.sparkSession)
        joined = (
            hot_keys.copy(self._rows, _RIGHT_SALT)
            .repartition(num_tasks, *join_keys)
            .join(right, join_keys, how)
        )
        # A hot key always has a match, so drop replicas that hit an empty salt bucket: they are not unmatched rows.
        self._rows = joined.filter(col(_MATCHED) | (col(_RIGHT_SALT) == 0)).drop(
            _MATCHED, _RIGHT_SALT
        )
        return self

    def rows(self) -> DataFrame:
        return self._rows.drop(_LEFT_SALT)

    def _broadcast(self, right: DataFrame, how: str) -> bool:
        """Apply a broadcast join if `right` is small enough, and return whether it was applied."""
        if can_broadcast := fits_broadcast(right):
            self._rows = self._rows.join(broadcast(right), self._keys, how)
        return can_broadcast

    def _salted(self, right: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the right side and join keys for a shuffle join. The first call also salts hot keys on the left."""
        if not self._sampled:
            if self._store:
                self._rows = self._like = materialize(self._rows)
            self._hot, self._sampled = find_hot_keys(self._like, self._keys), True
            if self._hot:
                self._rows = self._hot.split(self._rows, _LEFT_SALT)
        if self._hot is None:
            return right, self._keys
        return self._hot.copy(right, _LEFT_SALT), [*self._keys, _LEFT_SALT]


def lookup(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    **sampling,
) -> DataFrame:
    """Apply a single `SkewAwareJoins.lookup`. `sampling` accepts `like` or `store`."""
    return SkewAwareJoins(rows, keys, **sampling).lookup(right, how).rows()


def fan_out(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    **sampling,
) -> DataFrame:
    """Apply a single `SkewAwareJoins.fan_out`. `sampling` accepts `like` or `store`."""
    return SkewAwareJoins(rows, keys, **sampling).fan_out(right, how).rows()


def prefilter(df: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `df` to the keys in `rows` ahead of a shuffle, if those keys are small enough to broadcast."""
    distinct_keys = rows.select(*keys).distinct()
    return (
        df.join(broadcast(distinct_keys), list(keys), "left_semi")
        if fits_broadcast(distinct_keys)
        else df
    )


def split_by_bloom_filter(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized `rows`, without shuffling them, into those that may match `right` and those that cannot.

    The keys of `right` are broadcast as a Bloom filter of bounded size. More keys only add false positives.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 32) % SIEVE_WORDS
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOOM_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    # Equal values only have the same hash if their data types match.
    right_keys = right.select(
        [col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    bloom_filter = broadcast(
        materialize(
            right_keys.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS))
        )
    )
    might_match = (word_index == col(_WORD)) & (mask.bitwiseAND(col(_BITS)) == mask)
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def anti_join_keys(
    rows: DataFrame, keys: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Anti join materialized `rows` against distinct `keys`. Rows that cannot match are never shuffled.

    See `SkewAwareJoins` for `like`.
    """
    if fits_broadcast(keys):
        return lookup(rows, keys, keys.columns, "left_anti")
    candidates, unmatched = split_by_bloom_filter(rows, keys, keys.columns)
    return lookup(candidates, keys, keys.columns, "left_anti", like=like).unionByName(
        unmatched
    )
