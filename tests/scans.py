"""Recording which files a job scans, from the plans of its actions."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = [
    (DataFrameWriter, "parquet"),
    *((DataFrame, name) for name in ("collect", "count", "isEmpty", "toArrow")),
]


class Scan(NamedTuple):
    paths: str
    columns: set[str]
    prunes_partitions: bool


def find_parquet_scans(rows: DataFrame) -> Iterator[Scan]:
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            paths = leaf.relation().location().rootPaths().mkString(",")
            yield Scan(
                paths,
                set(leaf.requiredSchema().fieldNames()),
                leaf.partitionFilters().nonEmpty(),
            )


@contextmanager
def recorded_scans() -> Iterator[list[Scan]]:
    """The Parquet scans of all actions that run inside the block."""
    scans = []

    def recording(action: Callable) -> Callable:
        def run(self, *args, **options):
            scans.extend(
                find_parquet_scans(self if isinstance(self, DataFrame) else self._df)
            )
            return action(self, *args, **options)

        return run

    with ExitStack() as patches:
        for owner, name in ACTIONS:
            patches.enter_context(
                patch.object(owner, name, recording(getattr(owner, name)))
            )
        yield scans
