"""Calendar expressions for date columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    explode,
    expr,
    last_day,
    lit,
    lpad,
    month,
    pmod,
    sequence,
    trunc,
    when,
    year,
)

from tillbook.functions.periods import FIFTY_TWO_WEEKS, validate_leap_rule

_TRUNC_UNIT_BY_KIND = {"ytd": "year", "mtd": "month", "wtd": "week"}


def period_start(day: Column, kind: str) -> Column:
    """Return the first day of the year, month or week (starting Monday) containing ``day``."""
    return trunc(day, _TRUNC_UNIT_BY_KIND[kind])


def period_end(day: Column, kind: str) -> Column:
    """Return the last day of the year, month or week containing ``day``."""
    if kind == "mtd":
        return last_day(day)
    start = period_start(day, kind)
    return date_add(start, 6) if kind == "wtd" else date_sub(add_months(start, 12), 1)


def month_start(day: Column | str) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the month label."""
    return trunc(day, "month")


def is_leap_day(day: Column) -> Column:
    """Check whether the date is February 29."""
    return (dayofmonth(day) == 29) & (month(day) == 2)


def same_day_last_year(day: Column, leap_rule: str = "empty") -> Column:
    """Return the same date in the prior year. February 29 maps to null or February 28, per ``leap_rule``."""
    validate_leap_rule(leap_rule)
    prior_year_date = add_months(day, -12)
    return (
        prior_year_date
        if leap_rule == "clamp"
        else when(~is_leap_day(day), prior_year_date)
    )


def prior_year_as_of_bounds(day: Column, kind: str) -> tuple[Column, Column]:
    """Return the first and last as-of dates whose prior-year window includes ``day``.

    February 29 is first included on March 1. Its month has ended by then, so the month-to-date
    bounds are reversed and the range is empty.
    """
    if kind == "wtd":
        next_year_date = date_add(day, FIFTY_TWO_WEEKS.days)
        return next_year_date, period_end(next_year_date, kind)
    next_year_date = add_months(day, 12)
    return date_add(next_year_date, is_leap_day(day).cast("int")), period_end(
        next_year_date, kind
    )


def two_digit_year(day: Column, years_back: int = 0) -> Column:
    """Return the last two digits of the year minus ``years_back``, zero-padded."""
    return lpad(pmod(year(day) - years_back, lit(100)).cast("string"), 2, "0")


def month_label(day: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_name(day: Column | str) -> Column:
    """Return the full English month name."""
    return date_format(day, "MMMM")


def explode_days(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` through ``end``; none if a bound is null or they are reversed."""
    return explode(when(start <= end, sequence(start, end)))


def explode_months(start: Column, end: Column) -> Column:
    """Generate one row with the month's start date for each month that overlaps the range."""
    months = sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))
    return explode(when(start <= end, months))
