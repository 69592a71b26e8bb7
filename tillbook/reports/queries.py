"""Report entry points that read the input tables in ``data_dir``."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import (
    Comparison,
    Period,
    to_date,
    full_month_comparison,
)
from tillbook.operators.presentation import as_doubles, with_year_suffix
from tillbook.operators.sweep import get_required_sales_periods
from tillbook.reports import assortment, regrouping, stores, timelines
from tillbook.sources.tables import read_sales

AS_OF = date(2020, 11, 15)
MONTHS = full_month_comparison(date(2020, 1, 1), date(2021, 3, 1))
WEEKLY_DAYS = Period(date(2020, 3, 10), date(2021, 3, 31))
MOVING_DAYS = Period(date(2021, 1, 1), date(2021, 3, 31))


def year_to_date_report(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Comparison], DataFrame],
    as_of: date,
) -> DataFrame:
    """Run a report on year-to-date sales and the same period of the previous year."""
    windows = to_date("ytd", as_of)
    return with_year_suffix(
        report_fn(read_sales(spark, data_dir, windows), windows), as_of.year
    )


def one_sided_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the groups present in only one year of the year-to-date comparison, with the cause."""
    return year_to_date_report(spark, data_dir, regrouping.explain_one_sided, as_of)


def compare_by_codes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare year-to-date sales by code, keeping renamed stores and categories on one row."""
    return year_to_date_report(spark, data_dir, regrouping.compare_codes, as_of)


def compare_on_current_hierarchy(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Restate both years under each article's current merchandise group."""
    sales = read_sales(spark, data_dir, [Period(date.min, as_of)])
    return with_year_suffix(
        regrouping.compare_current_paths(sales, to_date("ytd", as_of)), as_of.year
    )


def linked_subcategory_compare(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare both years per family of subcategories that have ever shared articles."""
    windows = to_date("ytd", as_of)
    families = regrouping.build_subcategory_families(read_sales(spark, data_dir))
    totals = regrouping.compare_families(
        read_sales(spark, data_dir, windows), families, windows
    )
    return with_year_suffix(totals, as_of.year)


def hierarchy_subtotals(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the year-to-date comparison with subtotals at every merchandise level."""
    return year_to_date_report(spark, data_dir, stores.subtotals, as_of)


def sales_mix_shift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each division's share of store and chain net sales in both years."""
    return year_to_date_report(spark, data_dir, stores.division_shares, as_of)


def store_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank stores by daily, month-to-date and year-to-date growth."""
    sales = read_sales(spark, data_dir, to_date("ytd", as_of))
    return with_year_suffix(stores.build_scorecard(sales, as_of), as_of.year)


def like_for_like_growth(
    spark: SparkSession, data_dir: str, months: Comparison = MONTHS
) -> DataFrame:
    """Compute monthly growth, excluding store openings, closures and refits."""
    return as_doubles(
        stores.compute_like_for_like_growth(read_sales(spark, data_dir, months), months)
    )


def article_ytd_compare(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the year-to-date comparison per store and article."""
    return year_to_date_report(spark, data_dir, assortment.compare_articles, as_of)


def top_movers(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each store's top five and bottom five subcategories by year-over-year change."""
    return year_to_date_report(spark, data_dir, assortment.largest_changes, as_of)


def price_volume_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Decompose the change in net sales into price, volume and assortment effects."""
    return year_to_date_report(spark, data_dir, assortment.bridge, as_of)


def article_abc_shift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each article's chain-wide ABC class for the current and previous year."""
    return year_to_date_report(spark, data_dir, assortment.abc_classes, as_of)


def week_to_date_compare(
    spark: SparkSession, data_dir: str, days: Period = WEEKLY_DAYS
) -> DataFrame:
    """Compare each day's week-to-date sales with 52 weeks earlier, per store and directorate."""
    sales = read_sales(spark, data_dir, get_required_sales_periods(days, ["wtd"]))
    return as_doubles(
        timelines.compare_weeks_to_date(sales, days, ("store_code", "directorate_code"))
    )


def moving_annual_total(
    spark: SparkSession, data_dir: str, days: Period = MOVING_DAYS
) -> DataFrame:
    """Compare each day's rolling 365-day totals with the preceding 365 days, per store and division."""
    sales = read_sales(spark, data_dir, [timelines.get_rolling_sales_period(days)])
    return as_doubles(
        timelines.compute_rolling_totals(sales, days, ("store_code", "div"))
    )


def monthly_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot net sales per year, store and category into one column per month."""
    return as_doubles(
        timelines.pivot_months(read_sales(spark, data_dir), ("store_code", "cat"))
    )


def vat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly VAT per store and system."""
    return as_doubles(timelines.compute_monthly_vat(read_sales(spark, data_dir)))


def decline_streaks(
    spark: SparkSession, data_dir: str, months: Comparison = MONTHS
) -> DataFrame:
    """Find store divisions with at least three consecutive months of year-over-year decline."""
    sales = read_sales(spark, data_dir, months)
    return as_doubles(
        timelines.find_decline_streaks(sales, months, ("store_code", "div"))
    )
