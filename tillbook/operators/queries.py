"""Predefined comparison queries over the input tables in ``data_dir``."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period, to_date
from tillbook.operators import requests
from tillbook.operators.close import get_closing_snapshots, aggregate_by_quarter
from tillbook.operators.compare import (
    with_side_suffix,
    compare,
    compare_totals,
    aggregate_period,
    select_period_sales,
)
from tillbook.operators.presentation import as_doubles, with_year_suffix
from tillbook.operators.resends import compute_restated_totals
from tillbook.operators.spans import explode_spans
from tillbook.operators.sweep import (
    get_required_sales_periods,
    compute_spans_per_leap_rule,
    compute_comparison_spans,
)
from tillbook.operators.typed import parse_sales
from tillbook.sources.tables import ARCHIVE_YEAR, read_sales, read_snapshots, read_table

AS_OF = date(2020, 3, 10)
REST_OF_YEAR = Period(AS_OF, date(2020, 12, 31))
THIRTY_DAYS = Period(date(2020, 2, 10), AS_OF)
FEBRUARY_END_PERIODS = (
    Period(date(2020, 2, 28), date(2020, 3, 1)),
    Period(date(2021, 2, 28), date(2021, 3, 1)),
)


def _build_comparison(
    spark: SparkSession, data_dir: str, kind: str, as_of: date
) -> DataFrame:
    windows = to_date(kind, as_of)
    return with_year_suffix(
        compare(read_sales(spark, data_dir, windows), windows), as_of.year
    )


def _build_joined_comparison(
    spark: SparkSession, data_dir: str, kind: str, as_of: date
) -> DataFrame:
    totals = [
        aggregate_period(read_sales(spark, data_dir, [period]), period)
        for period in to_date(kind, as_of)
    ]
    return with_year_suffix(compare_totals(*totals), as_of.year)


def _build_side_totals(
    spark: SparkSession, data_dir: str, kind: str, side: str, as_of: date
) -> DataFrame:
    period = to_date(kind, as_of).sides()[side]
    totals = aggregate_period(read_sales(spark, data_dir, [period]), period)
    return with_year_suffix(with_side_suffix(totals, side), as_of.year)


def _build_daily_comparisons(
    spark: SparkSession, data_dir: str, kind: str, days: Period
) -> DataFrame:
    return explode_spans(
        as_doubles(
            compute_comparison_spans(
                read_sales(spark, data_dir, get_required_sales_periods(days, [kind])),
                days,
                [kind],
            )
        )
    )


def ytd_compare(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare year-to-date totals with the same period last year, per store, merchandise group and system."""
    return _build_comparison(spark, data_dir, "ytd", as_of)


def mtd_compare(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare month-to-date totals with the same period last year, per store, merchandise group and system."""
    return _build_comparison(spark, data_dir, "mtd", as_of)


def ytd_compare_joined(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the year-to-date comparison by aggregating each year separately and joining the totals."""
    return _build_joined_comparison(spark, data_dir, "ytd", as_of)


def mtd_compare_joined(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the month-to-date comparison by aggregating each year separately and joining the totals."""
    return _build_joined_comparison(spark, data_dir, "mtd", as_of)


def ytd_cur(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the current year-to-date totals per group."""
    return _build_side_totals(spark, data_dir, "ytd", "cur", as_of)


def ytd_prev(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return year-to-date totals per group as of the same day last year."""
    return _build_side_totals(spark, data_dir, "ytd", "prev", as_of)


def mtd_cur(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the current month-to-date totals per group."""
    return _build_side_totals(spark, data_dir, "mtd", "cur", as_of)


def mtd_prev(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return month-to-date totals per group as of the same day last year."""
    return _build_side_totals(spark, data_dir, "mtd", "prev", as_of)


def range_project(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the keys and measures of the unaggregated year-to-date sales rows."""
    period = to_date("ytd", as_of).cur
    return as_doubles(
        select_period_sales(read_sales(spark, data_dir, [period]), period)
    )


def ytd_sweep(
    spark: SparkSession, data_dir: str, days: Period = THIRTY_DAYS
) -> DataFrame:
    """Compute the year-to-date comparison for every day in a range, without persisting anything."""
    return _build_daily_comparisons(spark, data_dir, "ytd", days)


def mtd_sweep(
    spark: SparkSession, data_dir: str, days: Period = THIRTY_DAYS
) -> DataFrame:
    """Compute the month-to-date comparison for every day in a range, without persisting anything."""
    return _build_daily_comparisons(spark, data_dir, "mtd", days)


def leap_day_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute comparisons around the end of February in a leap year and the next year, under both leap rules."""
    yearly_spans = [
        compute_spans_per_leap_rule(
            read_sales(spark, data_dir, get_required_sales_periods(days)), days
        )
        for days in FEBRUARY_END_PERIODS
    ]
    return explode_spans(as_doubles(reduce(DataFrame.union, yearly_spans)))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested day with its two comparison windows, year suffixes, month labels and snapshot name."""
    return requests.build_request_windows(
        read_table(spark, data_dir, "report_requests")
    )


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months each request overlaps, with the labels of their month-end close tables."""
    return requests.explode_request_months(
        read_table(spark, data_dir, "report_requests")
    )


def requested_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requesting store's to-date totals with last year's, for every day of every request."""
    report_requests = read_table(spark, data_dir, "report_requests")
    sales = read_sales(
        spark,
        data_dir,
        get_required_sales_periods(requests.get_requested_period(report_requests)),
    )
    return as_doubles(requests.compute_request_totals(report_requests, sales))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each month's archived closing snapshot, tagged with their source file."""
    return with_year_suffix(
        get_closing_snapshots(read_snapshots(spark, data_dir)), ARCHIVE_YEAR
    )


def quarter_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly closing snapshots into quarterly totals; any null value makes its total null."""
    return with_year_suffix(
        aggregate_by_quarter(get_closing_snapshots(read_snapshots(spark, data_dir))),
        ARCHIVE_YEAR,
    )


def snapshot_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published snapshots affected by resent sales, with each store's net sales before and after."""
    required_periods = get_required_sales_periods(REST_OF_YEAR)
    resent_sales = parse_sales(
        read_table(spark, data_dir, "resent_sales"), required_periods
    )
    restated = compute_restated_totals(
        read_sales(spark, data_dir, required_periods), resent_sales, REST_OF_YEAR
    )
    return with_year_suffix(restated, AS_OF.year)
