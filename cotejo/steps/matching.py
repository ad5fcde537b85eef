"""Steps that join lines to member updates and the roster, and resolve the identity document to check against."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cotejo.operators.joins import lookup
from cotejo.plans.layout import LINE_ID, USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.members import (
    IDENTITY_FLAG,
    MATCHED,
    LINE_DOCUMENT,
    TRUSTED_DOCUMENT,
    UPDATE_DOCUMENT,
    MemberSources,
    identity_crosscheck,
    scan_clean_updates,
    update_matches,
    with_members,
)
from cotejo.plans.roster import ROSTER_DOCUMENT


def _read_line_users(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return typed_lines(spark, data_dir).select(*LINE_ID, USER, *columns)


def extract_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned user and document of each line in the active rosters, including superseded lines."""
    return MemberSources.scan(spark, data_dir).roster_lines


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current roster document, which lines are checked against."""
    return MemberSources.scan(spark, data_dir).roster()


def lookup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each line to its user's roster document."""
    joined_df = lookup(
        _read_line_users(spark, data_dir),
        current_documents(spark, data_dir),
        [USER],
        store=True,
    )
    return joined_df.select(*LINE_ID, USER, *ROSTER_DOCUMENT)


def lookup_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with the report fields from every update for its user."""
    return update_matches(spark, data_dir).drop(MATCHED)


def flag_update_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line, flagged 1 if its user has an update and 0 otherwise. The roster is ignored."""
    updated_users = (
        scan_clean_updates(spark, data_dir)
        .select(USER, lit(1).alias(MATCHED))
        .distinct()
    )
    flagged_df = lookup(
        _read_line_users(spark, data_dir), updated_users, [USER], store=True
    ).fillna({MATCHED: 0})
    return flagged_df.select(*LINE_ID, USER, MATCHED)


def resolve_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update, roster and line documents along with the trusted one, chosen by source priority."""
    resolved_df = with_members(
        _read_line_users(spark, data_dir, *LINE_DOCUMENT),
        MemberSources.scan(spark, data_dir),
    )
    return resolved_df.select(
        *LINE_ID, *UPDATE_DOCUMENT, *ROSTER_DOCUMENT, *LINE_DOCUMENT, *TRUSTED_DOCUMENT
    )


def reconcile_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the line's document matches the trusted document, for each report row."""
    return identity_crosscheck(spark, data_dir).select(*LINE_ID, USER, IDENTITY_FLAG)
