"""Load catalog queries. The catalog may list a load more than once, even with conflicting statuses."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from cotejo import settings
from cotejo.operators.joins import lookup
from cotejo.plans.layout import ACTIVE, ROSTER_FILE_NAME, WITHDRAWN

ID_RANGES = 32


def is_active() -> Column:
    """Check that a load is active. Unlike a line, a load with a null status is not active."""
    return col("estado") == ACTIVE


def is_roster_file() -> Column:
    return col("nombre_archivo") == ROSTER_FILE_NAME


def load_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null load IDs in `df`."""
    return df.select("load_id").filter(isnotnull("load_id")).distinct()


def active_loads(loads: DataFrame) -> DataFrame:
    return load_ids(loads.filter(is_active()))


def withdrawn_loads(loads: DataFrame) -> DataFrame:
    """Return the IDs of loads with at least one withdrawn catalog row and no active one."""
    return load_ids(loads.filter(col("estado") == WITHDRAWN)).subtract(
        active_loads(loads)
    )


def roster_loads(loads: DataFrame) -> DataFrame:
    """Return the IDs of loads marked as both active and a roster file on the same catalog row."""
    return load_ids(loads.filter(is_active() & is_roster_file()))


def load_origins(loads: DataFrame) -> DataFrame:
    """Return the minimum sender ID and minimum upload time per load, dropping loads that lack either."""
    min_exprs = (F.min(name).alias(name) for name in ("remitente_id", "fecha_carga"))
    return loads.groupBy("load_id").agg(*min_exprs).dropna()


def id_range(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min("load_id"), F.max("load_id")).first())


def middle_load_id(df: DataFrame) -> int:
    """Return the midpoint of the load ID range, which splits the loads into an older and a newer batch."""
    min_id, max_id = id_range(df)
    return 0 if min_id is None else (min_id + max_id) // 2


def filter_by_load_ids(
    df: DataFrame, ids: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Filter `df` to the loads in `ids`, which must be distinct.

    Uses an inner join because the optimizer would push a semi join below the parsing of `df` and shuffle payloads.
    """
    return lookup(df, ids.select("load_id"), ["load_id"], "inner", like=like).select(
        df.columns
    )


def read_loads(
    staged: DataFrame, ids: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `parse` to the staged rows of the loads in `ids`.

    `ids` must be distinct, and `parse` must work row by row and preserve `load_id`.

    The ID filter is pushed down to the scan to skip the files and pages of other loads. Large ID sets are pushed
    down as ranges, and extra loads within them are dropped after parsing to avoid shuffling unneeded payloads.
    """
    max_listed = settings.max_listed_loads(staged.sparkSession)
    id_literals = [
        f"{row.load_id}L"
        for row in ids.filter(isnotnull("load_id")).take(max_listed + 1)
    ]
    if len(id_literals) <= max_listed:
        return parse(
            staged.filter(
                f"load_id IN ({', '.join(id_literals)})" if id_literals else "false"
            )
        )
    in_range = staged.filter(
        " OR ".join(
            f"load_id BETWEEN {low}L AND {high}L" for low, high in _id_ranges(ids)
        )
    )
    return filter_by_load_ids(parse(in_range), ids, like=in_range)


def _id_ranges(ids: DataFrame) -> list[Row]:
    """Split the ID span into `ID_RANGES` equal-width buckets and return the minimum and maximum ID in each."""
    min_id, max_id = id_range(ids)
    bucket = expr(f"load_id div {(max_id - min_id) // ID_RANGES + 1}L").alias("stretch")
    return sorted(
        ids.dropna()
        .groupBy(bucket)
        .agg(F.min("load_id"), F.max("load_id"))
        .drop("stretch")
        .collect()
    )
