"""Sums and ratios with explicit null handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

_AMOUNT_SCALE_FACTOR = 10_000


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name. Nulls are ignored; the sum is null if there are no non-null values."""
    return [expr(f"sum(`{column}`) AS `{column}`") for column in columns]


def sum_columns_strict(columns: Iterable[str]) -> list[Column]:
    """Like ``sum_columns``, but the sum is null if any value is null."""
    return [
        expr(f"if(count(`{column}`) = count(*), sum(`{column}`), NULL) AS `{column}`")
        for column in columns
    ]


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows that meet a condition."""
    return F.sum(when(condition, col(column)))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimal amounts, returning a double, or null unless the denominator is positive.

    Both are first scaled to integers, which a double represents exactly. Equal ratios
    therefore produce identical doubles and tie when ranked.
    """
    scaled_numerator, scaled_denominator = (
        (amount * _AMOUNT_SCALE_FACTOR).cast("double")
        for amount in (numerator, denominator)
    )
    return when(denominator > 0, scaled_numerator / scaled_denominator)
