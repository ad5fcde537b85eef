"""Cross-check lines against member updates and the member roster."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from cotejo.functions.cells import clean
from cotejo.operators.joins import SkewAwareJoins, fan_out, prefilter
from cotejo.operators.rules import all_of
from cotejo.plans.layout import LINE_ID, USER
from cotejo.plans.lines import typed_lines
from cotejo.plans.roster import (
    ROSTER_DOCUMENT,
    newest_per_user,
    roster_lines,
    scan_roster_lines,
)
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import cast_to_schema, scan_updates

LINE_DOCUMENT = ("ben_tipo_id", "ben_id")
UPDATE_DOCUMENT = ("ben_tipo_id_mv", "ben_id_mv")
TRUSTED_DOCUMENT = ("ben_tipo_id_cross", "ben_id_cross")
UPDATE_COLUMNS = (
    "mv_dias_laborados",
    "mv_iva_pct",
    "tipo_novedad_diaria",
    "fecha_novedad",
    "justificacion",
)
MATCHED = "mv_encontrado"
IDENTITY_FLAG = "aud_mv_ok_doc_ben"


def _normalize_updates(updates: DataFrame) -> DataFrame:
    return updates.select(
        clean("codigo").alias(USER),
        clean("cod_tip_id_ben").alias("ben_tipo_id_mv"),
        clean("id_ben").alias("ben_id_mv"),
        col("dias_laborados").alias("mv_dias_laborados"),
        col("iva").alias("mv_iva_pct"),
        col("tipo_novedad").alias("tipo_novedad_diaria"),
        "fecha_novedad",
        "justificacion",
    )


def clean_updates(updates: DataFrame) -> DataFrame:
    """Clean the user code and document, apply the report's column names and drop updates without a user code."""
    return _normalize_updates(updates).filter(isnotnull(USER))


def scan_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_updates(scan_updates(spark, data_dir))


def normalize_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all member updates, cleaned and renamed for the audit. Blank user codes become null and match no line."""
    return _normalize_updates(scan_updates(spark, data_dir))


@dataclass(frozen=True)
class MemberSources:
    """Reference data for member checks: cleaned updates and active roster lines."""

    updates: DataFrame
    roster_lines: DataFrame

    @classmethod
    def from_tables(
        cls, staged: DataFrame, loads: DataFrame, updates: DataFrame
    ) -> Self:
        return cls(
            clean_updates(cast_to_schema(updates, "affiliate_updates")),
            roster_lines(staged, loads),
        )

    @classmethod
    def scan(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(
            scan_clean_updates(spark, data_dir), scan_roster_lines(spark, data_dir)
        )

    def roster(self) -> DataFrame:
        """Return the latest roster document for each user."""
        return newest_per_user(self.roster_lines).select(USER, *ROSTER_DOCUMENT)

    def billed_in(self, lines: DataFrame) -> Self:
        """Prefilter both sources to the users in a small set of materialized lines, to avoid shuffling the rest."""
        return type(self)(
            prefilter(self.updates, lines, [USER]),
            prefilter(self.roster_lines, lines, [USER]),
        )

    def stored(self) -> Self:
        """Deduplicate and materialize the roster once, for jobs that look up members repeatedly."""
        return type(self)(self.updates, materialize(newest_per_user(self.roster_lines)))


def roster_match_conditions() -> list[Column]:
    """Return conditions checking that the roster's document type and number each match the line's or are null."""
    return [
        coalesce(roster_col, line_col).eqNullSafe(col(line_col))
        for roster_col, line_col in zip(ROSTER_DOCUMENT, LINE_DOCUMENT)
    ]


def _marked(updates: DataFrame) -> DataFrame:
    return updates.withColumn(MATCHED, lit(1))


def with_updates(
    lines: DataFrame, updates: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Left join each line to all updates for its user, regardless of date, and add a match flag.

    `lines` is read once. If it derives from a materialized table, pass that table as `like`.
    """
    return fan_out(
        lines, _marked(updates), [USER], like=like, store=like is None
    ).fillna({MATCHED: 0})


def with_members(
    lines: DataFrame, members: MemberSources, like: DataFrame | None = None
) -> DataFrame:
    """Join as in `with_updates`, adding the trusted document and a flag for whether the line's document matches it.

    The order of precedence is update, roster, then line. Type and number are resolved separately.
    A line with no match in either source is compared with itself and passes.
    """
    joins = (
        SkewAwareJoins(lines, [USER], like, store=like is None)
        .lookup(members.roster())
        .fan_out(_marked(members.updates))
    )
    trusted_values = [
        coalesce(*sources)
        for sources in zip(UPDATE_DOCUMENT, ROSTER_DOCUMENT, LINE_DOCUMENT)
    ]
    is_match = all_of(
        col(line_col).eqNullSafe(value)
        for line_col, value in zip(LINE_DOCUMENT, trusted_values)
    )
    identity_columns = dict(zip(TRUSTED_DOCUMENT, trusted_values)) | {
        IDENTITY_FLAG: is_match
    }
    return joins.rows().fillna({MATCHED: 0}).withColumns(identity_columns)


def update_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every typed line to its user's updates. Unmatched lines are kept and flagged."""
    lines = typed_lines(spark, data_dir).select(*LINE_ID, USER)
    joined = with_updates(lines, scan_clean_updates(spark, data_dir))
    return joined.select(*LINE_ID, USER, MATCHED, *UPDATE_COLUMNS, *UPDATE_DOCUMENT)


def identity_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each line's beneficiary document against every update for its user and against the roster."""
    lines = typed_lines(spark, data_dir).select(*LINE_ID, USER, *LINE_DOCUMENT)
    checked = with_members(lines, MemberSources.scan(spark, data_dir))
    return checked.select(
        *LINE_ID, USER, *LINE_DOCUMENT, *TRUSTED_DOCUMENT, IDENTITY_FLAG
    )
