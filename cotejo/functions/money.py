"""Exact decimal arithmetic for monetary amounts.

Every constant is a `Decimal`: a float would promote the result to a double, and an integer zero would
widen the operands until Spark rounds a product early. Casting each rounded intermediate to `MONEY` keeps
the next product within Spark's maximum precision of 38 digits.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DecimalType

# Wide enough for the net amount of the largest parseable days, premium and discount at the highest tax rate.
MONEY = DecimalType(28, 2)
# Data type of the amount columns in published reports.
REPORTED_MONEY = DecimalType(26, 2)
SHARE = DecimalType(7, 6)
TOTAL = DecimalType(38, 6)
TOTAL_IN_CENTS = DecimalType(38, 2)
CENT = Decimal("0.01")


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(Decimal(0)))


def round_to_cents(amount: Column) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(amount, 2).cast(MONEY)


def to_reported_money(amount: Column) -> Column:
    """Cast to the report amount type, returning null beyond 24 integer digits. Use only in the final select."""
    return amount.try_cast(REPORTED_MONEY)


def effective_rate(percent: Column | str) -> Column:
    """Return the absolute tax rate, treating null as zero."""
    return F.abs(zero_if_null(percent))


def percent_of(amount: Column, percent: Column | str) -> Column:
    """Return the unrounded percentage of `amount` at the effective rate."""
    return (effective_rate(percent) * lit(CENT)).cast(SHARE) * amount


def gross_amount(days: Column | str, daily_premium: Column | str) -> Column:
    return round_to_cents(zero_if_null(days) * zero_if_null(daily_premium))


def discounted_amount(gross: Column, discount: Column | str) -> Column:
    """Add the signed discount to the gross amount; a reduction must be negative."""
    return round_to_cents(gross + zero_if_null(discount))


def tax_amount(discounted: Column, percent: Column | str) -> Column:
    """Compute the rounded tax, which has the same sign as the discounted amount."""
    return round_to_cents(percent_of(discounted, percent))


def net_amount(discounted: Column, tax: Column) -> Column:
    return round_to_cents(discounted + tax)


def gap(declared: Column | str, expected: Column) -> Column:
    """Return the absolute difference between the amounts. `declared` is not rounded first and is zero if null."""
    return F.abs(zero_if_null(declared) - expected)


def within_tolerance(
    declared: Column | str, expected: Column, tolerance: Column | Decimal = CENT
) -> Column:
    """Check whether the absolute difference is at most `tolerance`. The result is never null."""
    limit = tolerance if isinstance(tolerance, Column) else lit(Decimal(str(tolerance)))
    return (gap(declared, expected) <= limit).eqNullSafe(True)


def total(amount: Column | str, dtype: DecimalType = TOTAL) -> Column:
    """Sum amounts exactly, using a wide decimal to avoid overflow. Empty or all-null input returns zero."""
    return coalesce(F.sum(zero_if_null(amount).cast(dtype)), lit(0).cast(dtype))
