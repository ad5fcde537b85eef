"""Maintain the downstream table of current adjustments, with one accepted line per business key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cotejo.operators.groups import greatest_per_key
from cotejo.plans.layout import BUSINESS_KEY, LINE_COLUMNS
from cotejo.plans.lines import parse_lines
from cotejo.plans.loads import active_loads, middle_load_id, read_loads
from cotejo.plans.verdicts import accepted_lines
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_month
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines


def current_adjustments(spark: SparkSession, out_dir: str) -> StoredTable:
    """Return the adjustments table. The billing month is part of the key, so merges read only affected partitions."""
    return StoredTable(
        spark,
        f"{out_dir}/current_adjustments",
        by_month("anio", "mes", sort_by="tit_id"),
    )


def merge_loads(
    target: StoredTable,
    staged: DataFrame,
    ids: DataFrame | None = None,
    keep_in: str | None = None,
) -> DataFrame | None:
    """Validate the complete loads in `staged`, optionally filtered to `ids`, and upsert their accepted lines.

    Each key keeps the row with the highest load ID, so merges are idempotent and order-independent.
    If `keep_in` specifies a scratch folder, all accepted lines are stored there and returned, even superseded ones.
    """
    with scratch_scope(staged.sparkSession):
        lines = (
            parse_lines(staged)
            if ids is None
            else read_loads(staged, materialize(ids), parse_lines)
        )
        accepted = materialize(accepted_lines(lines, *LINE_COLUMNS), folder=keep_in)
        target.merge(
            accepted,
            BUSINESS_KEY,
            lambda df: greatest_per_key(df, BUSINESS_KEY, ["load_id"]),
        )
    return accepted if keep_in else None


def upsert_current_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted lines of active loads into the current adjustments in two batches."""
    target = current_adjustments(spark, out_dir or scratch_folder(spark))
    staged = scan_staged_lines(spark, data_dir)
    active_ids = active_loads(scan_load_catalog(spark, data_dir))
    is_older = col("load_id") <= middle_load_id(active_ids)
    for batch_ids in (active_ids.filter(is_older), active_ids.filter(~is_older)):
        merge_loads(target, staged, batch_ids)
    return target.read()
