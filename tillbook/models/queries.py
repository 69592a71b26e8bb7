"""Query entry points that run the estimates and models on the input tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.models import (
    forecasts,
    peers,
    raking,
    sketches,
    slices,
    subcategories,
    trend,
)
from tillbook.operators.presentation import as_doubles
from tillbook.reports.queries import AS_OF, year_to_date_report
from tillbook.sources.tables import read_sales, read_table

FORECAST_MONTHS = Period(date(2020, 7, 1), date(2021, 3, 31))
TREND_MONTHS = Period(date(2019, 1, 1), date(2021, 3, 31))


def approx_articles_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and year-to-date number of distinct articles sold, per store and chain-wide."""
    return sketches.estimate_distinct_articles(read_sales(spark, data_dir))


def approx_netsales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of row-level net sales per month and division."""
    return sketches.estimate_netsales_percentiles(read_sales(spark, data_dir))


def approx_frequent_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequently sold articles, with approximate counts."""
    return sketches.find_frequent_articles(read_sales(spark, data_dir))


def month_end_forecast(
    spark: SparkSession, data_dir: str, months: Period = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each store's full-month net sales as of the 15th, with actuals for comparison."""
    return forecasts.forecast_month_end_sales(read_sales(spark, data_dir), months)


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2021, 3, 1)
) -> DataFrame:
    """Forecast each store's daily net sales for a month from earlier data, with actual and prior-year sales."""
    return forecasts.forecast_daily_sales(read_sales(spark, data_dir), month)


def sales_trend_fit(
    spark: SparkSession, data_dir: str, months: Period = TREND_MONTHS
) -> DataFrame:
    """Fit the seasonally adjusted monthly growth trend for each store and category."""
    return trend.fit_seasonal_trends(
        read_sales(spark, data_dir, [months]), months, ("store_code", "cat")
    )


def raked_baseline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare sales per store and division with a baseline raked to both the store and division trends."""
    return year_to_date_report(spark, data_dir, raking.raked_sales, as_of)


def growth_driver_search(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the five slices that best explain the chain's year-over-year change, plus the remainder."""
    return year_to_date_report(spark, data_dir, slices.explaining_slices, as_of)


def store_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four peer groups by sales mix."""
    return as_doubles(
        peers.assign_peer_groups(read_table(spark, data_dir, "article_sales"))
    )


def missing_subcat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every article's subcategory from its description, so that missing subcategories can be imputed."""
    return subcategories.predict_subcategories(
        read_table(spark, data_dir, "article_sales")
    )
