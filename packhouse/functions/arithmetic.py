"""Sum and ratio expressions used in KPI calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio_sql(numerator: str, denominator: str, times: int = 1) -> str:
    """Return SQL for ``times * numerator / denominator`` rounded to two decimals; null on division by zero.

    Ties round away from zero. Uses integer arithmetic because floating-point error can round a tie the wrong way.
    """
    thousandths = f"CAST({numerator} AS decimal(25,0)) * {1000 * times} div nullif({denominator}, 0)"
    return f"double(round(({thousandths}) * 0.001, 2))"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to two decimals; null if ``denominator`` is 0."""
    return rounded_ratio_sql(numerator, denominator, times=100)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if ``denominator`` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning 0 when there are no values."""
    return total(column).cast("decimal(20,2)")
