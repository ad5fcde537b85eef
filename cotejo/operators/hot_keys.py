"""Detect and salt hot keys, which have too many rows for a single task.

Staged data is skewed: one load can hold a year of history and one placeholder code can appear on
millions of lines. Hot keys are estimated from a sample. The estimate only affects partitioning, so
an inaccurate one costs time but never changes a result.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from cotejo import settings
from cotejo.sources.scratch import ROW_ID

# Regardless of its row count, a key is only hot if it fills this fraction of an average task. This allows at
# most four hot keys per shuffle task, which bounds the data collected and broadcast.
TASK_SHARE = 0.25
SAMPLED_PER_HOT_KEY = 50

# Salt buckets are hash-partitioned and some will collide, so they are sized well below the threshold.
MIN_SLICES = 4

_KEY = "_hot_key"
_SLICES = "_slices"
_ROWS = "_rows"
_IS_TOTAL = "_is_total"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of `keys`, including nulls, and the number of salt buckets for each."""

    keys: Sequence[str]
    table: DataFrame
    total_slices: int

    def only(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def split(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each hot-key row to one of its key's salt buckets, numbered from 1. Other rows get salt 0."""
        salt = coalesce(
            pmod(_deterministic_salt(df), col(_SLICES)).cast("int") + 1, lit(0)
        )
        return self._join(df, "left").withColumn(salt_col, salt).drop(_KEY, _SLICES)

    def copy(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot-key row across its key's salt buckets, to join with rows salted by `split`."""
        salts = coalesce(sequence(lit(1), _SLICES), array(lit(0)))
        return (
            self._join(df, "left")
            .withColumn(salt_col, explode(salts))
            .drop(_KEY, _SLICES)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast(self.table), struct(*self.keys) == col(_KEY), how)


def _deterministic_salt(df: DataFrame) -> Column:
    """Build a salt that spreads rows under any partitioning and, unlike a random one, is stable across task retries.

    A materialized row ID meets both requirements. So does row position, until a shuffle makes the order within a
    partition nondeterministic; after that, only the partition ID and row content are stable.
    """
    if ROW_ID in df.columns:
        return xxhash64(ROW_ID)
    if not re.search(
        r"\bExchange\b", df._jdf.queryExecution().executedPlan().toString()
    ):
        return xxhash64(monotonically_increasing_id())
    scalar_cols = (
        df[name]
        for name, dtype in df.dtypes
        if "<" not in dtype and name.isidentifier()
    )
    return xxhash64(spark_partition_id(), *scalar_cols)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> HotKeys | None:
    """Return the keys with too many rows for one task, or None. Triggers a job, so `df` should be materialized.

    Each row counts `weight` times, which also multiplies the upper bound on the number of hot keys.
    """
    spark = df.sparkSession
    threshold = max(settings.hot_key_threshold(spark) // weight, 1)
    num_tasks = settings.shuffle_partitions(spark)
    fraction = min(1.0, SAMPLED_PER_HOT_KEY / threshold)
    grouped_sample = (
        df.select(*keys).sample(fraction, seed=0).groupingSets([list(keys), []], *keys)
    )
    counts = grouped_sample.agg(count("*").alias(_ROWS), grouping_id().alias(_IS_TOTAL))
    ranked = counts.filter(col(_ROWS) > threshold * fraction).orderBy(
        desc(_IS_TOTAL), desc(_ROWS)
    )
    # The grand total sorts first. The limit drops no hot keys, since only this many can each reach TASK_SHARE.
    top = (
        ranked.limit(1 + int(num_tasks * weight / TASK_SHARE))
        .select(struct(*keys).alias(_KEY), _ROWS)
        .toArrow()
    )
    sizes = top[_ROWS].to_numpy()
    skew_ratios = sizes[1:] / np.maximum(
        threshold * fraction, sizes[:1] / num_tasks * TASK_SHARE / weight
    )
    if not (skew_ratios > 1).any():
        return None
    bucket_counts = np.minimum(np.ceil(MIN_SLICES * skew_ratios), num_tasks).astype(
        np.int32
    )
    hot_table = (
        top[1:]
        .select([_KEY])
        .append_column(_SLICES, [bucket_counts])
        .filter(skew_ratios > 1)
    )
    return HotKeys(
        keys, spark.createDataFrame(hot_table), sum(hot_table[_SLICES].to_pylist())
    )
