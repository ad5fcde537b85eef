"""Sort-based as-of joins that avoid pairing each row with every event for its key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_first, lit, struct

from cotejo.operators.ordered import OrderedGroups

_TIME = "_time"
_EVENT = "_event"
_IS_ROW = "_is_row"
_NEAREST = "_nearest"


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    event_time_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest event at or before its time, or the earliest at or after it if `forward` is set.

    `events` must have one row per key and time, and share only the `keys` columns with `df`. Rows with no
    matching event, or with a null key or time, are kept with null event columns.
    """
    event_cols = [name for name in events.columns if name not in keys]
    event_rows = events.dropna(subset=[*keys, event_time_col]).select(
        *keys,
        col(event_time_col).alias(_TIME),
        lit(False).alias(_IS_ROW),
        struct(event_cols).alias(_EVENT),
    )
    timeline = df.withColumns({_TIME: col(row_time_col), _IS_ROW: lit(True)})
    timeline = timeline.unionByName(event_rows, allowMissingColumns=True)
    sort_order = desc_nulls_first if forward else asc_nulls_first
    filled = OrderedGroups(timeline, keys, [sort_order(_TIME), _IS_ROW]).previous(
        _NEAREST, col(_EVENT)
    )
    return filled.rows().filter(_IS_ROW).select(*df.columns, f"{_NEAREST}.*")
