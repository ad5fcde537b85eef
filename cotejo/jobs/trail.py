"""Field-level audit trail of line corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from cotejo.functions.cells import clean
from cotejo.jobs.corrections import UPSERT, has_valid_action
from cotejo.operators.extract import with_cells
from cotejo.operators.groups import greatest_per_key
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.layout import ADJUSTMENT_FIELDS, FIELD_COLUMNS, LINE_ID
from cotejo.plans.loads import load_ids, read_loads
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import read_table, scan_staged_lines

TRACKED_COLUMNS = (*FIELD_COLUMNS, "estado")


def _with_state(df: DataFrame) -> DataFrame:
    """Replace the payload and status columns with a `state` array of the tracked values as strings."""
    state = array(*map(clean, FIELD_COLUMNS), col("estado").cast("string"))
    return (
        with_cells(df, "valor", ADJUSTMENT_FIELDS)
        .withColumn("state", state)
        .drop("valor", *TRACKED_COLUMNS)
    )


def compute_field_changes(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per changed field by diffing consecutive versions of each line, starting from its staged row."""
    upsert_columns = {
        name: when(col("accion") == UPSERT, col(name)) for name in ("valor", "estado")
    }
    updates = materialize(
        _with_state(
            corrections.filter(has_valid_action())
            .distinct()
            .withColumns(upsert_columns)
        )
    )
    line_ids = updates.select(*LINE_ID).distinct()
    affected_lines = read_loads(
        staged, load_ids(updates), lambda df: lookup(df, line_ids, LINE_ID, "left_semi")
    )
    originals = materialize(
        _with_state(greatest_per_key(affected_lines, LINE_ID, ["valor", "estado"]))
    )

    # Staged rows have a null timestamp, so they sort before all corrections to the same line.
    history = OrderedGroups(
        updates.unionByName(originals, True),
        LINE_ID,
        ["fecha_correccion", "correction_id"],
    )
    with_previous = (
        history.previous("before", col("state"))
        .rows()
        .filter(isnotnull("correction_id"))
    )
    entries = transform(
        lit(list(TRACKED_COLUMNS)),
        lambda name, i: struct(name, get("before", i), get("state", i)),
    )
    fields = inline(entries).alias("field_name", "old_text", "new_text")
    exploded = with_previous.select("correction_id", *LINE_ID, "accion", fields)
    return exploded.filter(~col("old_text").eqNullSafe(col("new_text")))


def correction_audit_trail(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the old and new value of every cell or status changed by each correction.

    Superseded corrections are included. Values are cleaned before comparison, so padding changes are ignored, and a
    deletion sets them all to null. The audit trail of each corrected load is fully overwritten, because a
    late-arriving correction affects the diffs that follow it.
    """
    trail = StoredTable(
        spark,
        f"{out_dir or scratch_folder(spark)}/correction_trail",
        by_id_range("load_id"),
    )
    corrections = read_table(spark, data_dir, "line_corrections")
    with scratch_scope(spark):
        trail.replace(
            load_ids(corrections),
            compute_field_changes(scan_staged_lines(spark, data_dir), corrections),
        )
    return trail.read()
