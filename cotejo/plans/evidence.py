"""Aggregate report checks per line without generating the individual report rows.

The report contains the Cartesian product of each user's lines and updates. Per-line checks only need
to know whether *any* update matches, so lines are joined to the user's distinct tax rates and then
to the specific identity documents that would confirm them.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from cotejo.functions.caching import per_application
from cotejo.functions.money import effective_rate
from cotejo.operators.joins import SkewAwareJoins, lookup
from cotejo.operators.rules import all_of
from cotejo.plans.amounts import TAX_RATE, is_reconciled, reconcile, user_tax_rates
from cotejo.plans.layout import USER
from cotejo.plans.members import (
    LINE_DOCUMENT,
    UPDATE_DOCUMENT,
    MemberSources,
    roster_match_conditions,
)
from cotejo.sources.scratch import ROW_ID

# Whether an update's document type and number are non-null. A missing field is encoded as '',
# which is safe because cleaned text is never empty.
_NULL_PATTERNS = tuple(product((False, True), repeat=2))


def _null_pattern_column(pattern: tuple[bool, bool]) -> str:
    return f"gives_{pattern[0]:d}{pattern[1]:d}"


def _has_null_pattern(pattern: tuple[bool, bool]) -> Column:
    return all_of(
        isnotnull(name) == present for name, present in zip(UPDATE_DOCUMENT, pattern)
    )


@per_application
def _confirming_documents() -> Column:
    """Build an array of update documents (usually one) that would confirm a line, given its user's null patterns."""
    documents = []
    roster_matches = roster_match_conditions()
    for pattern in _NULL_PATTERNS:
        parts = list(zip(pattern, LINE_DOCUMENT, roster_matches))
        can_match = all_of(
            isnotnull(line_col) if present else matches
            for present, line_col, matches in parts
        )
        values = (
            col(line_col) if present else lit("") for present, line_col, _ in parts
        )
        document = struct(
            [value.alias(name) for value, name in zip(values, UPDATE_DOCUMENT)]
        )
        documents.append(when(col(_null_pattern_column(pattern)) & can_match, document))
    return array_compact(array(documents))


def line_evidence(
    lines: DataFrame,
    members: MemberSources,
    *keep_cols: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per line. `lines` must have a `row_id`. The output includes `keep_cols` and:

    - `update_count`: the number of updates for the line's user;
    - `amounts_ok`: whether any of its report rows has all four amounts within tolerance;
    - `identity_ok`: whether any of its report rows confirms its identity document;
    - `both_ok`: whether a single report row passes both checks.
    """
    flags = (
        bool_or(_has_null_pattern(pattern)).alias(_null_pattern_column(pattern))
        for pattern in _NULL_PATTERNS
    )
    joined = (
        SkewAwareJoins(lines, [USER], like)
        .lookup(members.roster())
        .fan_out(user_tax_rates(members.updates, *flags))
    )
    probes = reconcile(joined.rows()).select(
        *dict.fromkeys([ROW_ID, *keep_cols, USER, TAX_RATE, "update_count"]),
        is_reconciled().alias("amounts_ok"),
        (isnull("update_count") & all_of(roster_match_conditions())).alias(
            "stands_unmatched"
        ),
        posexplode_outer(_confirming_documents()).alias("probe", "document"),
    )
    documents = members.updates.select(
        USER,
        effective_rate(TAX_RATE).alias(TAX_RATE),
        struct([coalesce(name, lit("")).alias(name) for name in UPDATE_DOCUMENT]).alias(
            "document"
        ),
        lit(True).alias("reported"),
    ).distinct()

    identity_ok = coalesce("reported", "stands_unmatched")
    is_first_probe = coalesce("probe", lit(0)) == 0
    return (
        lookup(probes, documents, [USER, TAX_RATE, "document"], store=True)
        .groupBy(ROW_ID, *keep_cols)
        .agg(
            coalesce(F.sum(when(is_first_probe, col("update_count"))), lit(0)).alias(
                "update_count"
            ),
            bool_or("amounts_ok").alias("amounts_ok"),
            bool_or(identity_ok).alias("identity_ok"),
            bool_or(col("amounts_ok") & identity_ok).alias("both_ok"),
        )
    )
