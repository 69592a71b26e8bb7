"""Date ranges for job parameters, and the current and prior-year windows of period-to-date comparisons."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

ONE_DAY = timedelta(days=1)
FIFTY_TWO_WEEKS = timedelta(weeks=52)

# Year-to-date and month-to-date comparisons are stored for every day.
SNAPSHOT_KINDS = ("ytd", "mtd")

# February 29 has no prior-year equivalent: "empty" compares it with an empty period, "clamp" with February 28.
LEAP_RULES = ("empty", "clamp")


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return expr(f"DATE '{day.isoformat()}'")


def time_literal(time: datetime) -> Column:
    """Return a timestamp literal without a time zone, matching the type of ``landed_at``."""
    return expr(f"TIMESTAMP_NTZ '{time.isoformat()}'")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; empty if the bounds are reversed."""

    first: date
    last: date

    @property
    def is_empty(self) -> bool:
        """Whether the period contains no dates."""
        return self.last < self.first

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the period."""
        return sorted({day.replace(day=1) for day in self.days()})

    def holds(self, day: Column) -> Column:
        """Check whether a date falls within the period, including both bounds."""
        return day.between(date_literal(self.first), date_literal(self.last))


class Comparison(NamedTuple):
    """A current-year window and the corresponding prior-year window."""

    cur: Period
    prev: Period

    def sides(self) -> dict[str, Period]:
        """Return both windows, keyed by column suffix."""
        return {"cur": self.cur, "prev": self.prev}


def in_any_period(day: Column, periods: Iterable[Period]) -> Column:
    """Check whether a date falls within any of the periods."""
    return reduce(or_, (period.holds(day) for period in periods), lit(False))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether the column's value is one of the given dates."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def date_string_in_any_period(date_string: Column, periods: Iterable[Period]) -> Column:
    """Like ``in_any_period`` for ``yyyy-MM-dd`` strings. They sort like dates, so no cast blocks filter pushdown."""
    conditions = (
        date_string.between(period.first.isoformat(), period.last.isoformat())
        for period in periods
    )
    return reduce(or_, conditions, lit(False))


def validate_leap_rule(leap_rule: str) -> None:
    """Raise ``ValueError`` if the rule is not in ``LEAP_RULES``."""
    if leap_rule not in LEAP_RULES:
        raise ValueError(f"leap_rule must be one of {LEAP_RULES}, not {leap_rule!r}")


def window_start(kind: str, as_of: date) -> date:
    """Return the first day of the year (``ytd``), month (``mtd``) or week (``wtd``), or ``as_of`` itself (``day``)."""
    start_by_kind = {
        "ytd": as_of.replace(month=1, day=1),
        "mtd": as_of.replace(day=1),
        "wtd": as_of - timedelta(days=as_of.weekday()),
        "day": as_of,
    }
    if kind not in start_by_kind:
        raise ValueError(f"kind must be one of {tuple(start_by_kind)}, not {kind!r}")
    return start_by_kind[kind]


def to_date(kind: str, as_of: date, leap_rule: str = "empty") -> Comparison:
    """Return the period-to-date window ending on ``as_of`` and the corresponding prior-year window.

    Week-to-date windows shift by 52 weeks instead of a calendar year, so that the weekdays line up.
    """
    validate_leap_rule(leap_rule)
    current = Period(window_start(kind, as_of), as_of)
    is_leap_day = kind != "wtd" and (as_of.month, as_of.day) == (2, 29)
    if kind == "wtd":
        prior_as_of = as_of - FIFTY_TWO_WEEKS
    else:
        prior_as_of = date(
            as_of.year - 1, as_of.month, 28 if is_leap_day else as_of.day
        )
    prior_start = window_start(kind, prior_as_of)
    return Comparison(
        current,
        Period(
            prior_start,
            (
                prior_start - ONE_DAY
                if is_leap_day and leap_rule == "empty"
                else prior_as_of
            ),
        ),
    )


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return (day.replace(day=28) + timedelta(days=4)).replace(day=1) - ONE_DAY


def full_month_comparison(first_month: date, last_month: date) -> Comparison:
    """Return a range of full calendar months and the same months in the prior year."""
    first = first_month.replace(day=1)
    last = last_month.replace(day=1)
    prior_period = Period(
        first.replace(year=first.year - 1), month_end(last.replace(year=last.year - 1))
    )
    return Comparison(Period(first, month_end(last)), prior_period)


def days_after(day: date, end_date: date) -> Period:
    """Return the period after ``day`` through ``end_date``; empty if ``end_date <= day``, even at ``date.max``."""
    return (
        Period(day + ONE_DAY, end_date)
        if day < end_date
        else Period(day, day - ONE_DAY)
    )


def until_yesterday(start_date: date, run_date: date) -> Period:
    """Return the period a nightly run covers. The run date is excluded because its sales are still incomplete."""
    return Period(start_date, run_date - ONE_DAY)
