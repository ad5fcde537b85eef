"""Incrementally update the member roster as roster lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cotejo.plans.layout import USER
from cotejo.plans.loads import filter_by_load_ids, roster_loads
from cotejo.plans.roster import ROSTER_COLUMNS, newest_per_user, roster_entries
from cotejo.sources.scratch import materialize
from cotejo.sources.stored import MergeOnReadTable, by_hash
from cotejo.sources.tables import scan_load_catalog
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    build_batch_writer,
)


class LiveRoster:
    """Appends the latest line per user from each micro-batch.

    Rows retain their load ID and line number, so a late row from an older load cannot supersede a newer one.
    """

    def __init__(self, spark: SparkSession, out_dir: str, loads: DataFrame):
        self.roster = MergeOnReadTable(
            spark, f"{out_dir}/roster", by_hash(USER), newest_per_user
        )
        self._out_dir = out_dir
        self._roster_loads = materialize(roster_loads(loads))

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        return build_batch_writer(roster_entries(staged_df), self._apply, self._out_dir)

    def _apply(self, entries: DataFrame, batch_id: int) -> None:
        roster_lines = filter_by_load_ids(entries, self._roster_loads).select(
            *ROSTER_COLUMNS
        )
        self.roster.append(newest_per_user(roster_lines), batch_id)


def stream_baseline_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the staged lines into the roster and return each user's latest document."""
    staged_df, out_dir = resolve_stream_and_output_dir(
        spark, data_dir, "load_fields", out_dir
    )
    job = LiveRoster(spark, out_dir, scan_load_catalog(spark, data_dir))
    drain(job.writer(staged_df))
    return job.roster.read()
