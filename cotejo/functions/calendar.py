"""Date arithmetic in months and days."""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, when


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since the start of year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def days_covered(start_col: str, end_col: str) -> Column:
    """Return the inclusive period length in days, or null if either date is null or the start is after the end."""
    return when(col(start_col) <= col(end_col), datediff(end_col, start_col) + 1)
