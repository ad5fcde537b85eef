"""Retract withdrawn loads from the current adjustments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from cotejo.functions.money import TOTAL, zero_if_null
from cotejo.jobs.current import current_adjustments, merge_loads
from cotejo.operators.groups import greatest_per_key
from cotejo.operators.joins import lookup, split_by_bloom_filter
from cotejo.plans.layout import BUSINESS_KEY, LINE_COLUMNS, LINE_ID
from cotejo.plans.lines import parse_lines
from cotejo.plans.loads import (
    active_loads,
    load_ids,
    filter_by_load_ids,
    read_loads,
    withdrawn_loads,
)
from cotejo.plans.verdicts import accepted_lines
from cotejo.sources.scratch import materialize, scratch_folder, scratch_scope
from cotejo.sources.stored import StoredTable, by_id_range
from cotejo.sources.tables import scan_load_catalog, scan_staged_lines

NET = "nov_valor_neto"


class Retraction:
    """The current adjustments table and its retraction change log.

    The change log is written first. Withdrawn lines remain until the adjustments are updated, so a retry
    after an interruption detects the same changes and replaces their log entries.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.current = current_adjustments(spark, out_dir)
        self.changes = StoredTable(
            spark, f"{out_dir}/retractions", by_id_range("withdrawn_load_id")
        )

    def retract(
        self, staged: DataFrame, loads: DataFrame, accepted: DataFrame | None = None
    ) -> None:
        """Revert each withdrawn key to its latest accepted line from an active load, or delete it if there is none.

        `accepted` is a stored table of accepted lines covering all active loads. If provided, `staged` is not read.
        """
        with scratch_scope(staged.sparkSession):
            withdrawn = materialize(
                filter_by_load_ids(
                    self.current.read(), materialize(withdrawn_loads(loads))
                )
            )
            if self.changes.exists() and withdrawn.isEmpty():
                return
            keys = withdrawn.select(*BUSINESS_KEY)
            active_ids = active_loads(loads)
            candidates = (
                _validate_replacement_candidates(staged, active_ids, keys)
                if accepted is None
                else _select_replacement_candidates(accepted, active_ids, keys)
            )
            restored = materialize(
                greatest_per_key(candidates, BUSINESS_KEY, ["load_id"])
            )
            self.changes.replace(
                load_ids(withdrawn).toDF("withdrawn_load_id"),
                _changes(withdrawn, restored),
            )
            # The table has one row per key, so there is no need to scan it for hot keys.
            self.current.replace(keys, restored, like=keys)


def _validate_replacement_candidates(
    staged: DataFrame, ids: DataFrame, keys: DataFrame
) -> DataFrame:
    """Validate the lines matching `keys` in the loads `ids` and return the accepted ones."""
    # Duplicates share a business key, so lines with these keys can be validated independently of the rest.
    candidates = lookup(
        read_loads(staged, ids, parse_lines), keys, BUSINESS_KEY, "inner", store=True
    )
    return accepted_lines(candidates, *LINE_COLUMNS)


def _select_replacement_candidates(
    accepted: DataFrame, ids: DataFrame, keys: DataFrame
) -> DataFrame:
    """Select already accepted lines matching `ids` and `keys`, using a Bloom filter to avoid shuffling non-matches."""
    prefiltered = materialize(split_by_bloom_filter(accepted, keys, BUSINESS_KEY)[0])
    return lookup(
        filter_by_load_ids(prefiltered, ids),
        keys,
        BUSINESS_KEY,
        "inner",
        like=prefiltered,
    )


def _changes(withdrawn: DataFrame, restored: DataFrame) -> DataFrame:
    def select_prefixed(lines: DataFrame, prefix: str) -> DataFrame:
        return lines.select(
            *BUSINESS_KEY,
            *(col(name).alias(f"{prefix}_{name}") for name in (*LINE_ID, NET)),
        )

    return (
        select_prefixed(withdrawn, "withdrawn")
        .join(select_prefixed(restored, "restored"), list(BUSINESS_KEY), "left")
        .select(
            *BUSINESS_KEY,
            when(isnull("restored_load_id"), "removed")
            .otherwise("restored")
            .alias("change_kind"),
            *(
                f"{prefix}_{name}"
                for prefix in ("withdrawn", "restored")
                for name in LINE_ID
            ),
            (zero_if_null(f"restored_{NET}") - zero_if_null(f"withdrawn_{NET}"))
            .cast(TOTAL)
            .alias("net_change"),
        )
    )


def retract_withdrawn_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retract withdrawn loads from the current adjustments and report each affected key as restored or removed.

    Use the same `out_dir` as `upsert_current_adjustments`. If the adjustments table does not exist, it is first
    initialized to its pre-withdrawal state. `net_change` is the restored net amount minus the withdrawn net amount.
    """
    retraction = Retraction(spark, out_dir or scratch_folder(spark))
    staged = scan_staged_lines(spark, data_dir)
    loads = scan_load_catalog(spark, data_dir)
    with scratch_scope(spark):
        accepted = None
        if not retraction.current.exists():
            ids = active_loads(loads).union(withdrawn_loads(loads))
            accepted = merge_loads(
                retraction.current, staged, ids, keep_in=scratch_folder(spark)
            )
        retraction.retract(staged, loads, accepted)
    return retraction.changes.read()
