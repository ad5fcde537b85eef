"""Composite keys built from multiple columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, to_json


def composite_key(*cols: Column | str) -> Column:
    """Serialize columns into a single null-safe string key. Unlike a hash, it cannot collide."""
    return to_json(
        array(
            [
                (F.col(col) if isinstance(col, str) else col).cast("string")
                for col in cols
            ]
        )
    )
