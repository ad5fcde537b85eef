"""Track the latest state of each corrected line from an out-of-order correction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import DataStreamWriter

from cotejo.jobs.corrections import has_valid_action
from cotejo.operators.groups import first_per_key
from cotejo.plans.layout import LINE_ID
from cotejo.sources.stored import MergeOnReadTable, by_id_range
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    build_batch_writer,
)

# Order matters: the first two columns determine the latest correction.
_STATE_COLUMNS = ("fecha_correccion", "correction_id", "accion", "valor", "estado")


def _deduplicate_corrections(corrections: DataFrame) -> DataFrame:
    return first_per_key(corrections, [*LINE_ID, "correction_id"], ["fecha_correccion"])


class LiveCorrections:
    """Appends each micro-batch's corrections to a table, the job's only state, and resolves the latest on read.

    Deletions are retained as tombstones so that an older, late-arriving replacement cannot restore the line.
    Superseded corrections are also retained so that redeliveries are not counted twice.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.received = MergeOnReadTable(
            spark,
            f"{out_dir}/received",
            by_id_range("load_id"),
            _deduplicate_corrections,
        )
        self._out_dir = out_dir

    def writer(self, corrections: DataFrame) -> DataStreamWriter:
        return build_batch_writer(
            corrections.filter(has_valid_action()), self._apply, self._out_dir
        )

    def line_states(self) -> DataFrame:
        """Return the latest correction and the correction count for each corrected line."""
        grouped = self.received.read().groupBy(*LINE_ID)
        latest_df = grouped.agg(
            F.max(struct(*_STATE_COLUMNS)).alias("state"),
            count("*").alias("correction_count"),
        )
        return latest_df.select(*LINE_ID, "state.*", "correction_count")

    def _apply(self, corrections: DataFrame, batch_id: int) -> None:
        self.received.append(_deduplicate_corrections(corrections), batch_id)


def stream_line_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the correction stream and return each line's latest correction and correction count."""
    corrections, out_dir = resolve_stream_and_output_dir(
        spark, data_dir, "line_corrections", out_dir
    )
    job = LiveCorrections(spark, out_dir)
    drain(job.writer(corrections))
    return job.line_states().drop("fecha_correccion")
