"""Running sums and previous-value lookups within ordered groups of any size.

A window sorts each group in a single task. To avoid that, hot groups are first range-partitioned into
consecutive segments. Each segment gets its own window, and the aggregate of earlier segments is joined
in from a carry-over table with one row per hot key and segment.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from cotejo import settings
from cotejo.operators.hot_keys import find_hot_keys
from cotejo.sources.scratch import materialize

_SEGMENT = "_segment"
_POSITION = "_position"
_ORIGIN = "_origin"
_PLACE = "_place"
_CARRY = "_carry"


class OrderedGroups:
    """Add window columns to `rows`, partitioned by `keys` and sorted by `order`. `rows` should be materialized.

    Null keys are grouped like any other value. With no keys, the whole table is one hot group. The order
    of rows that tie on `order` is unspecified.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        num_tasks = settings.shuffle_partitions(rows.sparkSession)
        if not keys:
            rows = _range_partition(rows, order, num_tasks)
        elif hot := find_hot_keys(rows, keys):
            regular = hot.without(rows).withColumns(
                {_SEGMENT: lit(-1), _POSITION: lit(0)}
            )
            rows = regular.unionByName(
                _range_partition(
                    hot.only(rows), [*keys, *order], min(hot.total_slices, num_tasks)
                )
            )
        self._rows = rows
        self._keys = list(keys)
        self._segmented = _SEGMENT in rows.columns
        if self._segmented:
            self._window = Window.partitionBy(*keys, _SEGMENT).orderBy(
                *order, _POSITION
            )
        else:
            self._window = Window.partitionBy(*keys).orderBy(*order)

    def running_sum(self, name: str, value: Column) -> Self:
        """Add the sum of `value` up to and including each row."""
        local_sum = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if not self._segmented:
            return self.derive(name, local_sum)
        self._carry_in(F.sum(value), F.sum)
        return self.derive(name, coalesce(local_sum + col(_CARRY), local_sum, _CARRY))

    def row_number(self, name: str) -> Self:
        return self.running_sum(name, lit(1))

    def previous(self, name: str, value: Column) -> Self:
        """Add the last non-null `value` before each row."""
        local_previous = _last_non_null(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if not self._segmented:
            return self.derive(name, local_previous)
        self._carry_in(
            max_by(value, when(value.isNotNull(), col(_POSITION))), _last_non_null
        )
        return self.derive(name, coalesce(local_previous, _CARRY))

    def derive(self, name: str, value: Column) -> Self:
        """Add a derived column for use in later steps."""
        self._rows = self._rows.withColumn(name, value).drop(_CARRY)
        return self

    def rows(self) -> DataFrame:
        return self._rows.drop(_SEGMENT, _POSITION)

    def _carry_in(
        self, segment_agg: Column, accumulate: Callable[[Column], Column]
    ) -> None:
        """Join in the aggregate of earlier segments. Broadcast rows are bounded by hot keys plus range partitions."""
        group_cols = [*self._keys, _SEGMENT]
        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy(_SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_over = (
            self._rows.filter(col(_SEGMENT) >= 0)
            .groupBy(group_cols)
            .agg(segment_agg.alias(_CARRY))
            .select(
                struct(group_cols).alias(_PLACE),
                accumulate(col(_CARRY)).over(preceding).alias(_CARRY),
            )
        )
        self._rows = self._rows.join(
            broadcast(carry_over), struct(group_cols) == col(_PLACE), "left"
        ).drop(_PLACE)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _range_partition(
    rows: DataFrame, order: Sequence[Column | str], num_segments: int
) -> DataFrame:
    """Range-partition `rows`, adding a zero-based segment ID and an increasing position within each segment.

    Range bounds are sampled, so the result is materialized to give all readers the same partitioning. The
    source partition ID is the last range key so that even tied rows can be split across segments.
    """
    return materialize(
        rows.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(num_segments, *order, _ORIGIN)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SEGMENT: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
        .drop(_ORIGIN)
    )
