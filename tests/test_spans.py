"""Tests that splitting and aggregating date spans preserves daily values."""

import random
from collections import Counter
from datetime import date, timedelta
from functools import partial

import pytest

from tests.conditions import setting
from tests.rows import values
from tillbook.functions.periods import Period
from tillbook.operators.spans import (
    cut_around_leap_day,
    cut_into_blocks,
    compute_running_balances,
    explode_spans,
)

SCHEMA = "grp int, from_day date, to_day date, amount int"
MONDAY = date(2020, 3, 2)
cut_by_day, cut_by_week = (
    partial(cut_into_blocks, origin=MONDAY, length=length) for length in (1, 7)
)


@pytest.fixture(scope="module")
def spans() -> list[tuple]:
    rng = random.Random(5)
    starts = [
        date(rng.choice([2019, 2020]), 2, 20) + timedelta(rng.choice([*range(15), 300]))
        for _ in range(200)
    ]
    return [
        (n, start, start + timedelta(rng.choice([0, 0, 1, 6, 7, 40])), 1)
        for n, start in enumerate(starts)
    ]


@pytest.mark.parametrize("cut", [cut_by_day, cut_by_week, cut_around_leap_day])
def test_split_spans_cover_each_day_exactly_once(spark, spans, cut):
    days = explode_spans(cut(spark.createDataFrame(spans, SCHEMA)))
    expected = [
        (n, day) for n, first, last, _ in spans for day in Period(first, last).days()
    ]
    assert values(days, "grp", "as_of") == expected


def test_dst_transition_does_not_shift_dates(spark, spans):
    def collect_days() -> list[tuple]:
        return values(
            explode_spans(cut_by_week(spark.createDataFrame(spans, SCHEMA))),
            "grp",
            "block",
            "as_of",
        )

    expected = collect_days()
    with setting(spark, "spark.sql.session.timeZone", "America/Havana"):
        assert collect_days() == expected


def test_split_spans_stay_within_week_boundaries(spark, spans):
    for first, last, week in values(
        cut_by_week(spark.createDataFrame(spans, SCHEMA)), "from_day", "to_day", "block"
    ):
        assert week.weekday() == 0 and week <= first <= last < week + timedelta(7)


def test_leap_day_is_split_into_its_own_span(spark, spans):
    leap_day = date(2020, 2, 29)
    split_spans = values(
        cut_around_leap_day(spark.createDataFrame(spans, SCHEMA)), "from_day", "to_day"
    )
    assert {
        (first, last) for first, last in split_spans if first <= leap_day <= last
    } == {(leap_day, leap_day)}


def test_running_balances_match_daily_cumulative_sums(spark):
    rng, end = random.Random(6), date(2020, 1, 31)
    starts = [end - timedelta(rng.randrange(20)) for _ in range(60)]
    changes = [
        (rng.choice([1, 2, None]), start, end, rng.randint(-3, 3)) for start in starts
    ]
    expected = Counter()
    for group, first, last, amount in changes:
        expected.update({(group, day): amount for day in Period(first, last).days()})
    actual = explode_spans(
        compute_running_balances(
            spark.createDataFrame(changes, SCHEMA), ["grp"], ["amount"]
        )
    ).collect()
    assert len(actual) == len(expected)
    assert {(row.grp, row.as_of): row.amount for row in actual} == dict(expected)
