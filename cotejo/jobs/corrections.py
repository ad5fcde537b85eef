"""Apply the correction feed to staged lines and re-audit the affected loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from cotejo.operators.groups import greatest_per_key
from cotejo.operators.joins import anti_join_keys
from cotejo.operators.rules import null_as_false
from cotejo.plans.layout import LINE_ID, STAGED_COLUMNS, VERDICT
from cotejo.plans.lines import parse_lines
from cotejo.plans.loads import load_ids, read_loads
from cotejo.plans.verdicts import (
    DUPLICATE_KEY,
    VERDICT_COLUMNS,
    finalize_verdicts,
    judged_lines,
    with_line_rule_failures,
)
from cotejo.sources.scratch import materialize, scratch_folder
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import read_table, scan_staged_lines

# Action codes used by the correction feed.
UPSERT, DELETE = "U", "D"
ABSENT = "ABSENT"


def has_valid_action() -> Column:
    return null_as_false(col("accion").isin(UPSERT, DELETE))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each line, breaking ties by highest correction ID."""
    return greatest_per_key(corrections, LINE_ID, ["fecha_correccion", "correction_id"])


def _get_upsert_rows(corrections: DataFrame) -> DataFrame:
    return corrections.filter(col("accion") == UPSERT).select(
        *STAGED_COLUMNS, "correction_id"
    )


def apply_corrections(staged: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace or delete all staged rows of each corrected line. `latest` must have one correction per line."""
    unchanged = anti_join_keys(staged, latest.select(*LINE_ID))
    return unchanged.unionByName(_get_upsert_rows(latest), allowMissingColumns=True)


class CorrectedStaging:
    """A stored copy of the staging table, kept in sync with the correction feed.

    The latest correction for each line is also stored, including deletes. This makes merges
    idempotent and allows the feed to be applied in batches, in any order.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.lines = StoredTable(
            spark, f"{out_dir}/corrected_lines", by_id_range("load_id")
        )
        self.unassigned = StoredTable(
            spark, f"{out_dir}/rows_without_load", by_id_range("linea")
        )
        self.copied = StoredTable(
            spark, f"{out_dir}/copied_loads", by_id_range("load_id")
        )
        self.winners = StoredTable(
            spark, f"{out_dir}/winning_corrections", by_id_range("load_id")
        )
        self.set_aside = StoredTable(
            spark, f"{out_dir}/unusable_corrections", by_id_range("correction_id")
        )

    def read(self) -> DataFrame:
        return self.lines.read().unionByName(
            self.unassigned.read(), allowMissingColumns=True
        )

    def take_in(self, staged: DataFrame) -> None:
        """Ingest loads that are new or have grown since the last call, applying the corrections merged so far.

        Row counts are written last, so loads from an interrupted run are ingested again. The initial run also
        includes lines that corrections insert into loads with no staged rows.
        """
        row_counts = materialize(staged.groupBy("load_id").count())
        changed_loads = (
            materialize(row_counts.subtract(self.copied.read()))
            if self.copied.exists()
            else row_counts
        )
        if self.copied.exists() and changed_loads.isEmpty():
            return
        ids = load_ids(changed_loads)
        rows = (
            read_loads(staged, ids, lambda df: df)
            if self.copied.exists()
            else staged.dropna(subset="load_id")
        )
        rows = rows.withColumn("correction_id", lit(None).cast("bigint"))
        if self.winners.exists():
            latest = (
                self.winners.read_matching(ids)
                if self.lines.exists()
                else self.winners.read()
            )
            rows = apply_corrections(rows, latest.dropna(subset=list(LINE_ID)))
        self.lines.replace(ids, rows)
        self.unassigned.overwrite(staged.filter(isnull("load_id")))
        self.copied.overwrite(row_counts)

    def merge(self, corrections: DataFrame) -> None:
        """Merge a batch of corrections, quarantining those with an unknown action.

        Call this before `take_in` so that loads are written only once, with corrections already applied.
        """
        valid = corrections.filter(has_valid_action())
        invalid = corrections.filter(~has_valid_action()).distinct()
        self.set_aside.replace(invalid.select("correction_id"), invalid)
        self.winners.merge(valid, LINE_ID, latest_corrections)
        if self.lines.exists():
            corrected_keys = valid.select(*LINE_ID).distinct()
            self.lines.replace(
                corrected_keys,
                _get_upsert_rows(self.winners.read_matching(corrected_keys)),
            )


def reaudit(
    verdicts: StoredTable, staged: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Replace the stored verdicts of corrected loads and return the lines whose state changed.

    Entire loads are revalidated because a correction can create a duplicate of an unchanged line. The previous state
    is derived from `staged` rather than `verdicts`, so reruns and retries detect the same changes.
    """
    latest = materialize(latest_corrections(corrections.filter(has_valid_action())))
    ids = load_ids(latest)
    before = materialize(read_loads(staged, ids, _validate_lines))
    unchanged = anti_join_keys(before, latest.select(*LINE_ID))
    after = finalize_verdicts(
        materialize(unchanged.unionByName(_validate_lines(_get_upsert_rows(latest))))
    )
    verdicts.replace(ids, after.select(*LINE_ID, *VERDICT_COLUMNS))
    return _find_state_changes(
        finalize_verdicts(before), verdicts.read_matching(ids), latest
    )


def _validate_lines(staged: DataFrame) -> DataFrame:
    return with_line_rule_failures(parse_lines(staged)).select(
        *DUPLICATE_KEY, "linea", "failed_rules"
    )


def _find_state_changes(
    before: DataFrame, after: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return lines whose state changed. A line fails if any of its rows fails; `min` selects the failing verdict."""
    combined = (
        before.select(*LINE_ID, col(VERDICT).alias("state_before"))
        .unionByName(
            after.select(*LINE_ID, col(VERDICT).alias("state_after")),
            allowMissingColumns=True,
        )
        .unionByName(
            corrections.select(*LINE_ID, "correction_id"), allowMissingColumns=True
        )
    )
    state_aggs = (
        coalesce(F.min(name), lit(ABSENT)).alias(name)
        for name in ("state_before", "state_after")
    )
    return (
        combined.filter(isnotnull("linea"))
        .groupBy(*LINE_ID)
        .agg(*state_aggs, (count("correction_id") > 0).alias("corrected"))
        .filter(col("state_before") != col("state_after"))
    )


def merge_line_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply upserts and deletes to a stored copy of the staged lines and return the result.

    The latest correction for a line replaces or deletes every staged row with that line number.
    `correction_id` identifies the applied correction and is null for unchanged rows.
    """
    staging = CorrectedStaging(spark, out_dir or scratch_folder(spark))
    staging.merge(read_table(spark, data_dir, "line_corrections"))
    staging.take_in(scan_staged_lines(spark, data_dir))
    return staging.read()


def reaudit_after_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Revalidate corrected loads and return the lines whose verdict changed.

    A line's state is its verdict, or ABSENT if it has none. A line that was not `corrected` can still change
    state when a duplicate of it is added or removed.
    """
    staged = scan_staged_lines(spark, data_dir)
    verdicts = StoredTable(
        spark, f"{out_dir or scratch_folder(spark)}/verdicts", by_id_range("load_id")
    )
    lines = parse_lines(staged)
    if verdicts.exists():
        lines = read_loads(
            staged,
            materialize(load_ids(staged).subtract(load_ids(verdicts.read()))),
            parse_lines,
        )
    verdicts.append(judged_lines(lines, *LINE_ID))
    return reaudit(verdicts, staged, read_table(spark, data_dir, "line_corrections"))
