"""Small money and calendar expressions used by both pricing methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(date, "month")


def clamp_delta(delta: Column) -> Column:
    """A daily change from running totals: negative (a reset) or NULL becomes 0."""
    return F.coalesce(F.greatest(delta, F.lit(0)), F.lit(0))


def guard_commission(value: Column, raw_earnings: Column) -> Column:
    """The commission actually paid for a formula value.

    Negative values pay nothing; a NULL value (a NULL operand) falls back to
    the raw earnings, which are passed through unclamped.
    """
    return (
        F.when(value < 0, F.lit(0).cast("bigint"))
        .when(value.isNull(), raw_earnings.cast("bigint"))
        .otherwise(value.cast("bigint"))
    )


def null_safe_total(a: Column, b: Column) -> Column:
    """a + b with NULL counted as 0."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def sum_or_null(column: Column | str) -> Column:
    """SUM as a bigint: NULLs ignored, NULL when every value is NULL."""
    return F.sum(F.col(column) if isinstance(column, str) else column).cast("bigint")
