"""Incrementally update daily totals of accepted and rejected lines from the load catalog stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when, year
from pyspark.sql.streaming import DataStreamWriter

from cotejo.functions.money import total
from cotejo.plans.layout import NO_OK, OK, VERDICT
from cotejo.plans.lines import (
    UNREADABLE,
    readable,
    materialize_candidates,
    select_unreadable,
)
from cotejo.plans.loads import is_active
from cotejo.plans.verdicts import with_verdict
from cotejo.sources.scratch import materialize
from cotejo.sources.stored import TableLayout, StoredTable, by_id_range
from cotejo.sources.tables import scan_staged_lines
from cotejo.streaming.feeds import (
    resolve_stream_and_output_dir,
    drain,
    build_batch_writer,
)

_COUNT_COLUMNS = ("load_count", "ok_lines", "no_ok_lines", "unreadable_lines")
_MEASURE_COLUMNS = (*_COUNT_COLUMNS, "rejected_net")


def compute_load_totals(staged_df: DataFrame, load_ids: DataFrame) -> DataFrame:
    """Audit the loads in `load_ids` and return totals per load, with zeros for loads without lines."""
    candidates = materialize_candidates(staged_df, load_ids)
    outcomes = (
        with_verdict(readable(candidates))
        .select("load_id", VERDICT, "nov_valor_neto")
        .unionByName(
            select_unreadable(candidates).select(
                "load_id", lit(UNREADABLE).alias(VERDICT)
            ),
            True,
        )
        .unionByName(load_ids, True)
    )
    verdict = col(VERDICT)
    return outcomes.groupBy("load_id").agg(
        lit(1).cast("bigint").alias("load_count"),
        count_if(verdict == OK).alias("ok_lines"),
        count_if(verdict == NO_OK).alias("no_ok_lines"),
        count_if(verdict == UNREADABLE).alias("unreadable_lines"),
        total(when(verdict == NO_OK, col("nov_valor_neto"))).alias("rejected_net"),
    )


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    return rows.groupBy("upload_day").agg(*sum_exprs).filter(col("load_count") > 0)


class DailyQuality:
    """Audits each load once and stores its totals, so they can be moved to an earlier day without recomputation.

    The `days` table is committed before `loads`. If a micro-batch fails between the two commits, the retry
    sees `loads` unchanged, skips the `days` write based on its batch ID and completes the `loads` write.
    """

    def __init__(self, spark: SparkSession, out_dir: str, staged_df: DataFrame):
        self.days = StoredTable(
            spark,
            f"{out_dir}/days",
            TableLayout(lambda _: year("upload_day"), "upload_day"),
        )
        self.loads = StoredTable(spark, f"{out_dir}/loads", by_id_range("load_id"))
        self._out_dir = out_dir
        self._staged = staged_df

    def writer(self, catalog: DataFrame) -> DataStreamWriter:
        entries = catalog.filter(is_active()).select(
            "load_id", to_date("fecha_carga").alias("entry_day")
        )
        return build_batch_writer(entries.dropna(), self._apply, self._out_dir)

    def _apply(self, entries: DataFrame, batch_id: int) -> None:
        if self.loads.has_batch(batch_id):
            return
        deltas = materialize(
            self._changes(
                entries.groupBy("load_id").agg(F.min("entry_day").alias("entry_day"))
            )
        )
        self.days.merge(
            deltas.drop("load_id"), ["upload_day"], _aggregate_by_day, batch_id
        )
        upserts = deltas.filter(col("load_count") > 0)
        self.loads.replace(upserts.select("load_id"), upserts, batch_id)

    def _changes(self, entries: DataFrame) -> DataFrame:
        """Return deltas that add new and moved loads to their day and retract moved loads from their previous day."""
        load_ids = entries.select("load_id")
        entry_day_cols = [
            "load_id",
            col("entry_day").alias("upload_day"),
            *_MEASURE_COLUMNS,
        ]
        if not self.loads.exists():
            return entries.join(
                compute_load_totals(self._staged, load_ids), "load_id"
            ).select(entry_day_cols)
        existing_loads = self.loads.read_around(load_ids)
        new_loads = entries.join(
            compute_load_totals(
                self._staged, load_ids.join(existing_loads, "load_id", "left_anti")
            ),
            "load_id",
        )
        moved_loads = entries.join(existing_loads, "load_id").filter(
            col("entry_day") < col("upload_day")
        )
        retractions = moved_loads.select(
            "load_id",
            "upload_day",
            *((-col(name)).alias(name) for name in _MEASURE_COLUMNS),
        )
        return (
            new_loads.select(entry_day_cols)
            .unionByName(moved_loads.select(entry_day_cols))
            .unionByName(retractions)
        )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the load catalog, auditing each load on arrival and aggregating the results by upload day."""
    catalog, out_dir = resolve_stream_and_output_dir(spark, data_dir, "loads", out_dir)
    job = DailyQuality(spark, out_dir, scan_staged_lines(spark, data_dir))
    drain(job.writer(catalog))
    return job.days.read()
