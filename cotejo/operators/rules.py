"""Building blocks for validation rules.

Each builder returns a condition that is true when a row violates the rule.
The conditions are never null. Only `required` and `lower_bound` treat a null value as a violation.
"""

from collections.abc import Iterable, Mapping
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    when,
)

from cotejo.functions.cells import NUMBER, full_match


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def required(*fields: str) -> Column:
    return any_of(isnull(field) for field in fields)


def lower_bound(field: str, bound: Decimal | int, *, inclusive: bool) -> Column:
    """Flag nulls and values that violate `bound`. Clamping and rounding it for `NUMBER` never changes the result."""
    max_abs = Decimal(10) ** (NUMBER.precision - NUMBER.scale)
    step = Decimal(10) ** -NUMBER.scale
    bound = min(max(Decimal(bound), -max_abs), max_abs).quantize(
        step, ROUND_CEILING if inclusive else ROUND_FLOOR
    )
    value, limit = col(field), lit(bound)
    return ~null_as_false(value >= limit if inclusive else value > limit)


def ordered(first: str, second: str) -> Column:
    return null_as_false(col(first) > col(second))


def one_of(field: str, allowed_values: Iterable[str]) -> Column:
    return isnotnull(field) & ~col(field).isin(list(allowed_values))


def matches(field: str, pattern: str) -> Column:
    return null_as_false(~full_match(col(field), pattern))


def unique(group_size_col: str) -> Column:
    """Flag every row in a duplicate group, including the first, based on a group size column."""
    return null_as_false(col(group_size_col) > 1)


def triggered_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return an array of triggered rule names, in the order given."""
    return array_compact(
        array([when(condition, name) for name, condition in rules.items()]).cast(
            "array<string>"
        )
    )


def triggered_rules_csv(rules: Mapping[str, Column]) -> Column:
    """Return the triggered rule names as a comma-separated string, empty if there are none."""
    return concat_ws(",", *(when(condition, name) for name, condition in rules.items()))
