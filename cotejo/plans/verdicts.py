"""Apply the twelve validation rules and assign a verdict to each line.

The verdict depends only on the line and its load. Declared amounts and lookups are reported alongside it
but never affect it; see `cotejo.finance.strict` for a verdict that includes them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, when

from cotejo.functions.caching import per_application
from cotejo.operators.groups import with_group_size
from cotejo.operators.rules import (
    any_of,
    triggered_rules_csv,
    lower_bound,
    matches,
    one_of,
    ordered,
    required,
    unique,
)
from cotejo.plans.layout import (
    ADJUSTMENT_TYPES,
    BILLING_PERIOD,
    BUSINESS_KEY,
    LINE_ID,
    NO_OK,
    OK,
    PERIOD,
    PLACE_FORMATS,
    VERDICT,
)
from cotejo.plans.lines import typed_lines
from cotejo.sources.scratch import materialize_with_ids

DUPLICATE_KEY = ("load_id", *BUSINESS_KEY)
DUPLICATE_RULE = "R12"
RULE_CODES = tuple(f"R{number:02}" for number in range(1, 13))
VERDICT_COLUMNS = ("cnt_duplicados", "failed_rules", VERDICT)


def malformed_place() -> Column:
    return any_of(matches(column, pattern) for column, pattern in PLACE_FORMATS.items())


@per_application
def line_rules() -> Mapping[str, Column]:
    """Return the failure conditions of the eleven row-level rules, keyed by rule code."""
    return {
        "R01": required("tit_tipo_id", "tit_id"),
        "R02": required("ben_tipo_id", "ben_id"),
        "R03": required("nov_grupo_etario", "nov_tipo"),
        "R04": lower_bound("nov_dias_cobrados", 0, inclusive=True),
        "R05": lower_bound("nov_valor_prima_dia", 0, inclusive=False),
        "R06": required(*PERIOD),
        "R07": required(*BILLING_PERIOD),
        "R08": ordered(*PERIOD),
        "R09": ordered(*BILLING_PERIOD),
        "R10": one_of("nov_tipo", ADJUSTMENT_TYPES),
        "R11": malformed_place(),
    }


def is_ok() -> Column:
    return col(VERDICT) == OK


def verdict_for(has_failures: Column) -> Column:
    return when(has_failures, NO_OK).otherwise(OK)


def with_duplicate_count(lines: DataFrame) -> DataFrame:
    """Add the number of lines in the load with the same business key, including this one, or 0 if the key has a null."""
    with_counts = with_group_size(lines, DUPLICATE_KEY, "cnt_duplicados")
    return with_counts.withColumn(
        "cnt_duplicados",
        when(required(*BUSINESS_KEY), 0).otherwise(col("cnt_duplicados")),
    )


def with_line_rule_failures(lines: DataFrame) -> DataFrame:
    """Add `failed_rules` for the row-level rules only. `finalize_verdicts` adds the duplicate rule."""
    return lines.withColumn("failed_rules", triggered_rules_csv(line_rules()))


def finalize_verdicts(checked: DataFrame) -> DataFrame:
    """Count duplicates in the materialized output of `with_line_rule_failures` and assign verdicts."""
    line_failures = col("failed_rules")
    failures = concat_ws(
        ",",
        when(line_failures != "", line_failures),
        when(unique("cnt_duplicados"), DUPLICATE_RULE),
    )
    return with_duplicate_count(checked).withColumns(
        {"failed_rules": failures, VERDICT: verdict_for(failures != "")}
    )


def with_verdict(lines: DataFrame) -> DataFrame:
    """Add `cnt_duplicados`, `failed_rules` and the verdict to the materialized typed lines of complete loads."""
    return finalize_verdicts(with_line_rule_failures(lines))


def materialize_checked_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Materialize a scratch table with a `row_id`, the given columns and those that `finalize_verdicts` requires."""
    required_columns = dict.fromkeys([*columns, *DUPLICATE_KEY, "failed_rules"])
    return materialize_with_ids(
        with_line_rule_failures(lines).select(*required_columns)
    )


def judged_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` with each line's verdict. Reads `lines` once and materializes only the required columns."""
    return finalize_verdicts(materialize_checked_lines(lines, *columns)).select(
        *columns, *VERDICT_COLUMNS
    )


def accepted_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` for the lines that pass every rule."""
    return judged_lines(lines, *columns).filter(is_ok()).select(*columns)


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict, duplicate count and failed rule codes for every typed line."""
    return judged_lines(typed_lines(spark, data_dir), *LINE_ID)
