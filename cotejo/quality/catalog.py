"""Table-driven validation rules that can be updated without code changes."""

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_UP, Context, Decimal
from itertools import islice

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cotejo.functions.cells import PLAIN_NUMBER, SCIENTIFIC_NUMBER
from cotejo.functions.keys import composite_key
from cotejo.operators import rules
from cotejo.operators.extract import Kind
from cotejo.operators.groups import with_group_size
from cotejo.plans.layout import ADJUSTMENT_FIELDS, LINE_COLUMNS, LINE_ID
from cotejo.plans.lines import materialize_lines
from cotejo.sources.scratch import scratch_folder
from cotejo.sources.tables import read_table, scan_staged_lines

log = logging.getLogger(__name__)

# Each rule adds to the query plan, so large catalogs are applied in batches of this size.
RULES_PER_PASS = 250

_KINDS = {field.column: field.kind for field in ADJUSTMENT_FIELDS}

# Rule kind -> (allowed field kinds, argument count). None means unrestricted.
_SIGNATURES = {
    "required": (None, 0),
    "at_least": ([(Kind.NUMBER,)], 1),
    "above": ([(Kind.NUMBER,)], 1),
    "ordered": ([(Kind.DATE, Kind.DATE), (Kind.NUMBER, Kind.NUMBER)], 0),
    "one_of": ([(Kind.TEXT,)], None),
    "matches": ([(Kind.TEXT,)], 1),
    "unique": (None, 0),
}


@dataclass(frozen=True)
class CatalogRule:
    """A row of the rule catalog."""

    name: str
    kind: str | None
    fields: list[str] | None
    args: list[str] | None

    @property
    def bound(self) -> Decimal | None:
        """The first argument as a full-precision decimal, or None if it is not numeric.

        Values that overflow or underflow keep their sign and remain extremely large or small.
        """
        text = self.args[0].strip(" ")
        if not re.fullmatch(f"{PLAIN_NUMBER}|{SCIENTIFIC_NUMBER}", text):
            return None
        return Context(prec=len(text), rounding=ROUND_UP, traps=[]).create_decimal(text)

    def defect(self, spark: SparkSession) -> str | None:
        """Return the reason the rule is invalid, or None if it is valid."""
        if self.kind not in _SIGNATURES:
            return "unknown kind"
        if (
            self.fields is None
            or self.args is None
            or None in self.fields
            or None in self.args
        ):
            return "null list or element"
        if not self.fields or not set(self.fields) <= set(LINE_COLUMNS):
            return "no or unknown fields"
        field_kinds, arg_count = _SIGNATURES[self.kind]
        if field_kinds and tuple(map(_KINDS.get, self.fields)) not in field_kinds:
            return "fields do not fit the kind"
        if arg_count not in (None, len(self.args)):
            return "arguments do not fit the kind"
        if self.kind in ("at_least", "above") and self.bound is None:
            return "bound is not a number"
        if self.kind == "matches" and not _is_valid_regex(spark, self.args[0]):
            return "invalid pattern"
        return None

    def fires(self) -> Column:
        """Return the failure condition of a valid row-level rule. `unique` is unsupported, as it compares rows."""
        match self.kind:
            case "required":
                return rules.required(*self.fields)
            case "at_least" | "above":
                return rules.lower_bound(
                    self.fields[0], self.bound, inclusive=self.kind == "at_least"
                )
            case "ordered":
                return rules.ordered(*self.fields)
            case "one_of":
                return rules.one_of(self.fields[0], self.args)
            case "matches":
                return rules.matches(self.fields[0], self.args[0])
        raise ValueError(f"A rule of kind {self.kind} cannot be decided on one line")


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Check that the pattern compiles on the JVM, since Spark's Java regex syntax differs from Python's."""
    try:
        for variant in (pattern, f"(?:{pattern})"):
            spark._jvm.java.util.regex.Pattern.compile(variant)
    except IllegalArgumentException:
        return False
    return True


def _validate_rules(catalog: DataFrame) -> Iterator[tuple[CatalogRule, str | None]]:
    """Yield each rule with its validation error, if any, and log the errors. Fetches one partition at a time."""
    for row in catalog.select(
        "rule_name", "rule_kind", "field_names", "args"
    ).toLocalIterator():
        rule = CatalogRule(*row)
        if error := rule.defect(catalog.sparkSession):
            log.warning("Skipping rule %s: %s", rule.name, error)
        yield rule, error


def read_rules(catalog: DataFrame) -> tuple[list[CatalogRule], dict[str, str]]:
    """Return the catalog's valid rules and a mapping from each skipped rule's name to its validation error."""
    results = list(_validate_rules(catalog))
    return [rule for rule, error in results if not error], {
        rule.name: error for rule, error in results if error
    }


def find_violations(lines: DataFrame, valid_rules: Sequence[CatalogRule]) -> DataFrame:
    """Find violations in materialized lines, with one pass for all row-level rules and one shuffle for all `unique` rules."""
    conditions = {
        rule.name: rule.fires() for rule in valid_rules if rule.kind != "unique"
    }
    violations = lines.select(
        *LINE_ID, explode(rules.triggered_rule_names(conditions)).alias("rule_name")
    )
    unique_keys = [
        when(
            ~rules.required(*rule.fields),
            struct(lit(rule.name), composite_key(*rule.fields)),
        )
        for rule in valid_rules
        if rule.kind == "unique"
    ]
    if not unique_keys:
        return violations
    keyed = lines.select(
        *LINE_ID, inline(array_compact(array(unique_keys))).alias("rule_name", "key")
    )
    with_counts = with_group_size(keyed, ["load_id", "rule_name", "key"], "group_size")
    return violations.union(
        with_counts.filter(rules.unique("group_size")).select(*violations.columns)
    )


def apply_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply a rule catalog of any size to materialized lines in batches and return the violations."""
    spark = lines.sparkSession
    valid_rules = (rule for rule, error in _validate_rules(catalog) if not error)
    scratch_dir = scratch_folder(spark)
    first_violations = violations = find_violations(
        lines, list(islice(valid_rules, RULES_PER_PASS))
    )
    while rule_batch := list(islice(valid_rules, RULES_PER_PASS)):
        find_violations(lines, rule_batch).write.parquet(scratch_dir, mode="append")
        violations = first_violations.union(
            spark.read.schema(first_violations.schema).parquet(scratch_dir)
        )
    return violations


def catalog_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line and violated catalog rule. Invalid rules are logged and skipped."""
    return apply_catalog(
        materialize_lines(scan_staged_lines(spark, data_dir)),
        read_table(spark, data_dir, "rule_catalog"),
    )
