"""Incrementally reconcile audited lines as member updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from cotejo.operators.joins import fan_out, lookup, prefilter
from cotejo.plans.amounts import (
    AMOUNT_INPUTS,
    TAX_RATE,
    RECONCILED_COLUMNS,
    cast_report_amounts,
    reconcile,
    reconcile_untaxed,
)
from cotejo.plans.layout import LINE_ID, USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import MATCHED, clean_updates
from cotejo.sources.stored import MergeOnReadTable, StoredTable, by_hash
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    build_batch_writer,
)

BY_USER = by_hash(USER)


def _marked(reconciled_df: DataFrame, matched: int) -> DataFrame:
    return reconciled_df.select(
        *LINE_ID, USER, lit(matched).alias(MATCHED), *RECONCILED_COLUMNS
    )


def _drop_superseded_rows(rows: DataFrame) -> DataFrame:
    """Drop unmatched rows for users with any matched row, since an update matches all of its user's lines at once."""
    matched = rows.filter(col(MATCHED) == 1)
    unmatched = rows.filter(col(MATCHED) == 0)
    return matched.unionByName(
        lookup(unmatched, matched.select(USER).distinct(), [USER], "left_anti")
    )


class LiveReconciliation:
    """Maintains the reconciliation table from a stream of member updates.

    A line's first update supersedes its unmatched row, and each subsequent update adds a row.
    Each micro-batch writes only its own matched rows.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.lines = StoredTable(spark, f"{out_dir}/lines", BY_USER)
        self.reconciliation = MergeOnReadTable(
            spark, f"{out_dir}/reconciliation", BY_USER, _drop_superseded_rows
        )
        self._out_dir = out_dir

    def start_from(self, lines: DataFrame) -> None:
        """Initialize the tables with the typed lines marked as unmatched. No-op if already initialized."""
        if not self.reconciliation.exists():
            self.lines.overwrite(lines.select(*LINE_ID, USER, *AMOUNT_INPUTS))
            self.reconciliation.overwrite(
                _marked(reconcile_untaxed(self.lines.read()), matched=0)
            )

    def writer(self, updates: DataFrame) -> DataStreamWriter:
        return build_batch_writer(
            clean_updates(updates).select(USER, TAX_RATE), self._apply, self._out_dir
        )

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        if not self.reconciliation.has_batch(batch_id):
            matched = fan_out(
                prefilter(self.lines.read_around(updates), updates, [USER]),
                updates,
                [USER],
                "inner",
            )
            self.reconciliation.append(_marked(reconcile(matched), matched=1), batch_id)


def stream_update_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the member update stream to the typed lines, replacing unmatched rows with matched ones."""
    updates, out_dir = resolve_stream_and_output_dir(
        spark, data_dir, "affiliate_updates", out_dir
    )
    job = LiveReconciliation(spark, out_dir)
    job.start_from(typed_lines(spark, data_dir))
    drain(job.writer(updates))
    return cast_report_amounts(job.reconciliation.read())
