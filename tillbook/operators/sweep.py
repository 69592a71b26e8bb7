"""Period-to-date comparisons for every date in a range, computed in a single scan of the sales.

Sales are first aggregated into *cells*, one per group and day. Each cell becomes a *delta*: an amount that
applies from an as-of date to the end of its year, month or week. Running sums over a group's deltas produce
*spans* of dates with constant totals, which are then exploded into daily rows.

Sales rows are never joined to dates or duplicated per date. A window partition holds one group's cells for one
period and its prior-year equivalent, so it has at most 731 rows regardless of the group's size.
"""

import calendar
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import prior_year_as_of_bounds, is_leap_day, period_end
from tillbook.functions.periods import (
    LEAP_RULES,
    ONE_DAY,
    SNAPSHOT_KINDS,
    Comparison,
    Period,
    validate_leap_rule,
    date_literal,
    in_any_period,
    to_date,
)
from tillbook.operators.compare import split_by_side
from tillbook.operators.spans import (
    cut_around_leap_day,
    compute_running_balances,
    explode_spans,
)
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES, paired_column_names


def compute_daily_comparisons(
    sales: DataFrame,
    days: Period,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    leap_rule: str = "empty",
) -> DataFrame:
    """Compute the ``compare`` result for each kind (``ytd``, ``mtd``, ``wtd``) and date, keyed by ``kind, as_of``."""
    return explode_spans(
        compute_comparison_spans(sales, days, kinds, keys, measures, leap_rule)
    )


def compute_comparison_spans(
    sales: DataFrame,
    days: Period,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    leap_rule: str = "empty",
) -> DataFrame:
    """Return the unexploded form of ``compute_daily_comparisons``: one row per date range with constant totals."""
    deltas = compute_to_date_deltas(sales, days, kinds, keys, measures)
    return accumulate_deltas(deltas, days, keys, measures, leap_rule)


def compute_spans_per_leap_rule(sales: DataFrame, days: Period) -> DataFrame:
    """Compute the comparison spans under each ``leap_rule`` to show how the rule affects the results."""
    spans = compute_running_balances(
        compute_to_date_deltas(sales, days),
        ("kind", *KEYS),
        ("current_cells", *paired_column_names(MEASURES)),
    )
    spans_per_rule = spans.select(
        explode(lit(list(LEAP_RULES))).alias("leap_rule"), "*"
    )
    return _clear_prev_on_leap_day(
        spans_per_rule, col("leap_rule") == "empty", MEASURES
    ).drop("current_cells")


def get_required_sales_periods(
    days: Period, kinds: Sequence[str] = SNAPSHOT_KINDS
) -> Comparison:
    """Return the current and prior-year sale date ranges needed for the given as-of dates."""
    first_day_windows, last_day_windows = (
        [to_date(kind, day, "clamp") for kind in kinds]
        for day in (days.first, days.last)
    )
    return Comparison(
        Period(min(windows.cur.first for windows in first_day_windows), days.last),
        Period(
            min(windows.prev.first for windows in first_day_windows),
            max(windows.prev.last for windows in last_day_windows),
        ),
    )


def bucket_sale_dates(
    sales: DataFrame, snapshots: Iterable[tuple[str, date]]
) -> DataFrame:
    """Round each sale date up to the nearest window boundary of the given ``(kind, as_of)`` snapshots.

    The result is valid only for those snapshots. For month ends, it yields one cell per group and month, not per day.
    """
    windows = [
        window for kind, as_of in snapshots for window in to_date(kind, as_of, "clamp")
    ]
    boundaries = sorted(
        {
            boundary
            for window in windows
            for boundary in (window.first - ONE_DAY, window.last)
        }
    )
    when_clauses = " ".join(
        f"WHEN {DATE_COLUMN} <= DATE '{boundary}' THEN DATE '{boundary}'"
        for boundary in boundaries
    )
    return sales.withColumn(
        DATE_COLUMN, expr(f"CASE {when_clauses} ELSE {DATE_COLUMN} END")
    )


def compute_to_date_deltas(
    sales: DataFrame,
    days: Period,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute each group's sales deltas per ``kind`` and side, effective from ``from_day`` through ``to_day``."""
    return compute_deltas_from_cells(
        to_date_cells(sales, days, kinds, keys, measures), days, kinds, keys, measures
    )


def to_date_cells(
    sales: DataFrame,
    days: Period,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Aggregate sales by group and sale date, bucketing dates that belong to the same windows."""
    sale_date = col(DATE_COLUMN)
    return (
        sales.filter(in_any_period(sale_date, get_required_sales_periods(days, kinds)))
        .groupBy(*keys, _sale_date_bucket(sale_date, days, kinds).alias(DATE_COLUMN))
        .agg(*sum_columns(measures))
    )


def compute_deltas_from_cells(
    cells: DataFrame,
    days: Period,
    kinds: Sequence[str] = SNAPSHOT_KINDS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Convert the output of ``to_date_cells`` into period-to-date deltas without a shuffle."""
    sale_date = col(DATE_COLUMN)

    def build_effective_range(
        kind: str, side: str, from_day: Column, to_day: Column
    ) -> Column:
        return struct(
            lit(kind).alias("kind"),
            lit(side).alias("side"),
            greatest(from_day, date_literal(days.first)).alias("from_day"),
            least(to_day, date_literal(days.last)).alias("to_day"),
        )

    effective_ranges = [
        build_effective_range(kind, "cur", sale_date, period_end(sale_date, kind))
        for kind in kinds
    ]
    effective_ranges += [
        build_effective_range(kind, "prev", *prior_year_as_of_bounds(sale_date, kind))
        for kind in kinds
    ]
    deltas = cells.select(*keys, *measures, inline(array(*effective_ranges))).filter(
        "from_day <= to_day"
    )
    current_cells = expr("int(side = 'cur') AS current_cells")
    return deltas.select(
        "kind", "from_day", "to_day", *keys, current_cells, *split_by_side(measures)
    )


def accumulate_deltas(
    deltas: DataFrame,
    days: Period,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    leap_rule: str = "empty",
) -> DataFrame:
    """Accumulate the output of ``compute_to_date_deltas`` into spans of running totals."""
    validate_leap_rule(leap_rule)
    spans = compute_running_balances(
        deltas, ("kind", *keys), ("current_cells", *paired_column_names(measures))
    )
    if leap_rule == "empty" and _has_leap_day(days):
        # Week-to-date uses a 364-day offset, so every date has a prior-year equivalent.
        spans = _clear_prev_on_leap_day(spans, col("kind") != "wtd", measures)
    return spans.drop("current_cells")


def _clear_prev_on_leap_day(
    spans: DataFrame, condition: Column, measures: Sequence[str]
) -> DataFrame:
    """On February 29, where ``condition`` holds, null the prior-year measures and drop groups with no current sales."""
    should_clear = condition & is_leap_day(col("from_day"))
    prev_columns = {
        name: when(~should_clear, col(name))
        for name in paired_column_names(measures, ("prev",))
    }
    return (
        cut_around_leap_day(spans)
        .filter((col("current_cells") > 0) | ~should_clear)
        .withColumns(prev_columns)
    )


def _sale_date_bucket(sale_date: Column, days: Period, kinds: Sequence[str]) -> Column:
    """Round a sale date up to the last date that belongs to the same requested windows.

    For a single nightly run, this reduces the year to date to two cells per group: earlier months and the current month.
    """
    first_day_windows = [to_date(kind, days.first, "clamp") for kind in kinds]
    boundaries = {
        boundary
        for windows in first_day_windows
        for window in windows
        for boundary in (window.first - ONE_DAY, window.last)
    }
    prev_as_of_period = Period(
        min(windows.prev.last for windows in first_day_windows),
        get_required_sales_periods(days, kinds).prev.last,
    )
    bucket = when(prev_as_of_period.holds(sale_date), sale_date)
    for boundary in map(date_literal, sorted(boundaries)):
        bucket = bucket.when(sale_date <= boundary, boundary)
    return bucket.otherwise(sale_date)


def _has_leap_day(days: Period) -> bool:
    leap_years = filter(calendar.isleap, range(days.first.year, days.last.year + 1))
    return any(days.first <= date(year, 2, 29) <= days.last for year in leap_years)
