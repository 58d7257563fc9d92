"""Amount and date arithmetic with consistent null handling across reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, trunc, try_divide

MONEY_TYPE = "decimal(20,2)"


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast a value to ``MONEY_TYPE``, treating null as 0."""
    return null_to_zero(value).cast(MONEY_TYPE)


def money_sum(value: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null amounts."""
    return to_money(F.sum(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Dividing decimals directly could reduce the result's scale to as few as six digits.
    """
    operands = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(*(value.cast("double") for value in operands))


def net_amount(
    add: Sequence[Column | str], subtract: Sequence[Column | str] = ()
) -> Column:
    """Return the sum of ``add`` minus the sum of ``subtract``, treating nulls as 0."""
    terms = [null_to_zero(value) for value in add] + [
        -null_to_zero(value) for value in subtract
    ]
    return sum(terms[1:], terms[0]).cast("decimal(12,2)")


def days_spanned(
    start: Column | str, end: Column | str, inclusive: bool = True
) -> Column:
    """Count the days from ``start`` to ``end``, including both if ``inclusive``. Return null if either is null."""
    return datediff(end, start) + int(inclusive)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")
