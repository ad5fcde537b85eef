"""Suggest validation rules that nearly all accepted lines already satisfy.

Candidate rules are generated from per-field statistics computed in Spark, then evaluated on all lines
by the same code that applies the rule catalog. Candidates with enough support are returned in the
catalog's schema, with the number of accepted lines each would reject.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from decimal import ROUND_FLOOR, Context
from itertools import chain, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    length,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    xxhash64,
)

from cotejo.functions.shapes import CHARACTER_CLASSES, text_shape
from cotejo.operators.extract import Kind
from cotejo.operators.joins import lookup
from cotejo.operators.ordered import OrderedGroups
from cotejo.plans.layout import FIELD_COLUMNS, LINE_COLUMNS, columns_of
from cotejo.plans.lines import typed_lines
from cotejo.plans.verdicts import accepted_lines
from cotejo.quality.catalog import CatalogRule, find_violations, read_rules
from cotejo.sources.scratch import materialize
from cotejo.sources.tables import SCHEMAS, read_table

MIN_SUPPORT = 0.97

# An allowlist includes the most frequent values or formats until they cover this fraction of non-null rows.
MIN_VALUE_COVERAGE = 0.995

# Among numeric fields, only monetary amounts are comparable. Amounts are excluded from candidate keys.
COMPARABLE_AMOUNTS = (
    "nov_valor_prorrateo",
    "nov_valor_con_dcto",
    "nov_iva",
    "nov_valor_neto",
)
KEY_FIELDS = ("linea", *columns_of(Kind.TEXT), *columns_of(Kind.DATE))

# Key cardinality is estimated with HyperLogLog sketches of 2^14 registers, with a tolerance of three standard errors.
SKETCH_LOG_SIZE = 14
SKETCH_ERROR = 0.024


def _candidate_rule(
    kind: str, fields: Sequence[str], args: Sequence[str] = ()
) -> CatalogRule:
    return CatalogRule("__".join([kind, *fields]), kind, list(fields), list(args))


def _suggest_structural_rules() -> Iterator[CatalogRule]:
    yield from (_candidate_rule("required", [name]) for name in FIELD_COLUMNS)
    for comparable_cols in (columns_of(Kind.DATE), COMPARABLE_AMOUNTS):
        yield from (
            _candidate_rule("ordered", pair)
            for pair in permutations(comparable_cols, 2)
        )


def _approx_distinct_counts(
    lines: DataFrame, keys: Sequence[frozenset[str]]
) -> dict[frozenset[str], int]:
    """Estimate the distinct count of each key combined with `load_id`, for all keys in a single pass."""
    hashed = lines.select(
        [xxhash64("load_id", name).alias(name) for name in KEY_FIELDS]
    )
    hash_exprs = ", ".join(f"xxhash64({', '.join(sorted(key))})" for key in keys)
    estimate = hll_sketch_estimate(hll_sketch_agg("col", SKETCH_LOG_SIZE))
    counts = (
        hashed.selectExpr(f"posexplode(array({hash_exprs}))")
        .groupBy("pos")
        .agg(estimate)
    )
    return {keys[position]: count for position, count in counts.collect()}


def _suggest_unique_key_rules(
    lines: DataFrame, line_count: int
) -> Iterator[CatalogRule]:
    """Find near-unique keys by starting from each field and greedily adding the field that raises cardinality most."""
    frontier, unique_keys = (
        _approx_distinct_counts(lines, [frozenset([name]) for name in KEY_FIELDS]),
        [],
    )
    while frontier:
        unique_keys += [
            key
            for key, count in frontier.items()
            if count >= (1 - SKETCH_ERROR) * line_count
        ]
        extensions = {
            key: [key | {name} for name in KEY_FIELDS if name not in key]
            for key in frontier
        }
        extensions = {
            key: [
                ext
                for ext in keys
                if not any(unique_key <= ext for unique_key in unique_keys)
            ]
            for key, keys in extensions.items()
        }
        candidates = list(dict.fromkeys(chain.from_iterable(extensions.values())))
        counts = _approx_distinct_counts(lines, candidates) if candidates else {}
        best = {
            key: max(keys, key=counts.get) for key, keys in extensions.items() if keys
        }
        frontier = {
            ext: counts[ext]
            for key, ext in best.items()
            if counts[ext] > (1 + SKETCH_ERROR) * frontier[key]
        }
    return (
        _candidate_rule("unique", [name for name in KEY_FIELDS if name in key])
        for key in unique_keys
    )


def _suggest_lower_bound_rules(lines: DataFrame) -> Iterator[CatalogRule]:
    """Suggest each numeric field's first percentile as its lower bound.

    The bound is rounded down to one significant digit to avoid overfitting.
    """
    percentiles = lines.agg(
        *(percentile_approx(name, 0.01).alias(name) for name in columns_of(Kind.NUMBER))
    ).first()
    for name, percentile in percentiles.asDict().items():
        if percentile is not None:
            bound = f"{percentile.normalize(Context(prec=1, rounding=ROUND_FLOOR)):f}"
            yield _candidate_rule("at_least", [name], [bound])


def _most_frequent_values(texts: DataFrame, value_expr: Column) -> dict[str, list[Row]]:
    """Return each field's most frequent values up to `MIN_VALUE_COVERAGE`, with line counts and text length ranges.

    An allowlist is only useful if it is much smaller than the data. A field with n non-null rows is treated as
    high-cardinality and omitted if it needs more than min(3 * sqrt(n), n / 2) values.
    """
    lengths = [
        F.min(length("text")).alias("shortest"),
        F.max(length("text")).alias("longest"),
    ]
    counts = materialize(
        texts.groupBy("field", value_expr.alias("choice")).agg(
            F.count("*").alias("lines"), *lengths
        )
    )
    field_totals = counts.groupBy("field").agg(F.sum("lines").alias("texts"))
    ranked = OrderedGroups(counts, ["field"], [desc("lines"), "choice"]).running_sum(
        "covered", col("lines")
    )
    within_coverage = col("covered") - col("lines") < MIN_VALUE_COVERAGE * col("texts")
    top_values = materialize(
        lookup(ranked.rows(), field_totals, ["field"], like=counts).filter(
            within_coverage
        )
    )
    list_sizes = top_values.groupBy("field", "texts").count()
    eligible_fields = list_sizes.filter(
        col("count") <= least(3 * sqrt("texts"), col("texts") / 2)
    ).select("field")
    by_field = defaultdict(list)
    for row in sorted(
        lookup(top_values, eligible_fields, ["field"], "left_semi").collect()
    ):
        by_field[row.field].append(row)
    return by_field


def _build_regex(shapes: list[Row]) -> str:
    """Build a regex matching any of `shapes`. Single-run shapes use the observed length range, e.g. `[0-9]{8,12}`."""

    def shape_to_regex(shape: Row) -> str:
        quantifier = (
            f"{{{shape.shortest},{shape.longest}}}" if len(shape.choice) == 1 else "+"
        )
        patterns = {
            symbol: char_class + quantifier
            for symbol, char_class in CHARACTER_CLASSES.items()
        }
        return "".join(
            patterns.get(symbol, re.escape(symbol)) for symbol in shape.choice
        )

    return "|".join(map(shape_to_regex, shapes))


def _suggest_text_rules(lines: DataFrame) -> Iterator[CatalogRule]:
    """Suggest an allowlist for each low-cardinality text field, falling back to a regex for the others."""
    texts = lines.unpivot([], columns_of(Kind.TEXT), "field", "text").dropna()
    allowlists = _most_frequent_values(texts, col("text"))
    yield from (
        _candidate_rule("one_of", [name], [row.choice for row in values])
        for name, values in allowlists.items()
    )
    formats = _most_frequent_values(
        texts.filter(~col("field").isin(list(allowlists))), text_shape(col("text"))
    )
    yield from (
        _candidate_rule("matches", [name], [_build_regex(shapes)])
        for name, shapes in formats.items()
    )


def _is_covered(candidate: CatalogRule, catalog: Sequence[CatalogRule]) -> bool:
    """Return whether a catalog rule implies the candidate or applies the same type of constraint to its fields."""
    related_kinds = {
        "at_least": ("at_least", "above"),
        "matches": ("matches", "one_of"),
    }.get(candidate.kind, (candidate.kind,))
    existing_fields = [rule.fields for rule in catalog if rule.kind in related_kinds]
    if candidate.kind == "required":
        return any(set(candidate.fields) <= set(fields) for fields in existing_fields)
    if candidate.kind == "unique":
        return any(set(fields) <= set(candidate.fields) for fields in existing_fields)
    return candidate.fields in existing_fields


def suggest_rules(lines: DataFrame, catalog: Sequence[CatalogRule]) -> DataFrame:
    """Return rules not covered by `catalog` that reach `MIN_SUPPORT` on the materialized `lines`."""
    line_count = lines.count()
    candidates = [
        *_suggest_structural_rules(),
        *_suggest_lower_bound_rules(lines),
        *_suggest_text_rules(lines),
        *_suggest_unique_key_rules(lines, line_count),
    ]
    candidates = [rule for rule in candidates if not _is_covered(rule, catalog)]
    rule_data = {
        "rule_name": [rule.name for rule in candidates],
        "rule_kind": [rule.kind for rule in candidates],
        "field_names": [rule.fields for rule in candidates],
        "args": [rule.args for rule in candidates],
    }
    violations = (
        find_violations(lines, candidates)
        .groupBy("rule_name")
        .agg(F.count("*").alias("violating_lines"))
    )
    return (
        lines.sparkSession.createDataFrame(pa.table(rule_data), SCHEMAS["rule_catalog"])
        .join(violations, "rule_name", "left")
        .fillna({"violating_lines": 0})
        .withColumn("support", 1 - try_divide("violating_lines", lit(line_count)))
        .filter(col("support") >= MIN_SUPPORT)
    )


def suggested_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest required-field, lower-bound, ordering, allowlist, format and uniqueness rules the catalog lacks.

    The first four columns can be added to the catalog unchanged. `support` is the fraction of accepted lines
    that satisfy the rule, at least 97%.
    """
    catalog, _ = read_rules(read_table(spark, data_dir, "rule_catalog"))
    return suggest_rules(
        materialize(accepted_lines(typed_lines(spark, data_dir), *LINE_COLUMNS)),
        catalog,
    )
