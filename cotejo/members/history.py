"""Version history of each user's roster document, showing what past audits were checked against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    when,
)

from cotejo.operators.asof import asof_join
from cotejo.operators.ordered import OrderedGroups
from cotejo.operators.rules import all_of
from cotejo.plans.layout import LINE_ID, USER
from cotejo.plans.lines import materialize_lines
from cotejo.plans.members import LINE_DOCUMENT, roster_match_conditions
from cotejo.plans.roster import ROSTER_DOCUMENT, scan_roster_lines
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import scan_staged_lines


def resolve_documents_per_load(roster_lines: DataFrame) -> DataFrame:
    """Return the last listed `document` per user and roster load, flagging conflicts as `ambiguous`."""
    document = struct(*ROSTER_DOCUMENT)
    return roster_lines.groupBy(USER, "load_id").agg(
        F.max(struct("linea", document.alias("document")))["document"].alias(
            "document"
        ),
        (F.min(document) != F.max(document)).alias("ambiguous"),
    )


def build_document_versions(roster_lines: DataFrame) -> DataFrame:
    """Collapse each user's consecutive roster loads with the same document into one version row.

    Loads are ordered newest first, and each version is keyed by its last load.
    """
    load_id = col("load_id")
    document = col("document")
    version_end = when(~document.eqNullSafe(col("next_document")), load_id)
    with_boundaries = (
        OrderedGroups(
            materialize(resolve_documents_per_load(roster_lines)),
            [USER],
            [load_id.desc()],
        )
        .previous("next", struct(load_id, document))
        .derive("next_document", col("next.document"))
        .previous("later_end", version_end)
        .rows()
    )
    versions = with_boundaries.groupBy(
        USER, "document", coalesce(version_end, "later_end")
    ).agg(
        F.min(load_id).alias("from_load_id"),
        max_by("next.load_id", load_id).alias("to_load_id"),
        count("*").alias("load_count"),
        bool_or("ambiguous").alias("ambiguous"),
    )
    return versions.select(
        USER, "from_load_id", "to_load_id", "document.*", "load_count", "ambiguous"
    )


def check_against_past_rosters(lines: DataFrame, roster_lines: DataFrame) -> DataFrame:
    """Join each stored line to its user's entry in the newest roster load that is not newer than its own."""
    rosters = resolve_documents_per_load(roster_lines).select(
        USER, col("load_id").alias("roster_load_id"), "document.*"
    )
    joined = asof_join(lines, materialize(rosters), [USER], "load_id", "roster_load_id")
    document_ok = when(isnotnull("roster_load_id"), all_of(roster_match_conditions()))
    return joined.select(
        *LINE_ID,
        USER,
        "roster_load_id",
        *ROSTER_DOCUMENT,
        document_ok.alias("document_ok")
    )


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's document versions and the range of roster loads in which each was valid.

    `to_load_id` is null for the current document. A version is `ambiguous` if one of its loads listed the
    user with different documents.
    """
    return build_document_versions(scan_roster_lines(spark, data_dir))


def asof_roster_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each line's document against the roster as of the line's upload, rather than the latest roster.

    `document_ok` is null if the user had not yet appeared in any roster.
    """
    lines = materialize_lines(
        scan_staged_lines(spark, data_dir), *LINE_ID, USER, *LINE_DOCUMENT
    )
    return check_against_past_rosters(lines, scan_roster_lines(spark, data_dir))
