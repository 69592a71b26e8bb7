"""Forecast store net sales as the store's run rate times the calendar weight of the forecast days.

The *run rate* (``pace``) is net sales per unit of calendar weight. A store's baseline run rate (``usual_pace``)
is the median over its recent trading months, which is robust to openings, refits and one-off large orders.
"""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    dayofmonth,
    expr,
    greatest,
    last_day,
    lit,
    percentile,
    try_divide,
)

from tillbook.functions.amounts import zero_if_null, sum_where
from tillbook.functions.dates import explode_days, month_label, month_start
from tillbook.functions.periods import FIFTY_TWO_WEEKS, Period, date_literal, month_end
from tillbook.models.trading_calendar import TradingCalendar
from tillbook.operators.presentation import as_doubles
from tillbook.schema import DATE_COLUMN
from tillbook.workspace import materialize

log = logging.getLogger(__name__)

_BASELINE_MONTHS = 6


def forecast_month_end_sales(
    sales: DataFrame, months: Period, observed_days: int = 15
) -> DataFrame:
    """Forecast each store's total for each of the given months from that month's first ``observed_days`` days.

    The remaining days use a weighted average of the month-to-date and baseline run rates. The blend weight and
    the calendar are fitted on sales before the first month to avoid data leakage.
    """
    day = col(DATE_COLUMN)
    start = date_literal(months.first)
    daily_sales = _aggregate_store_days(sales)
    calendar = TradingCalendar.fit(daily_sales.filter(day < start))
    first_day = col("month")
    cutoff_day = date_add("month", observed_days - 1)
    mtd_sales = sum_where(dayofmonth(day) <= observed_days, "netsales").alias(
        "mtd_netsales"
    )
    mtd_run_rate = col("mtd_netsales") / calendar.weight_between(first_day, cutoff_day)
    projections = materialize(
        _aggregate_store_months(daily_sales, calendar, mtd_sales)
        .transform(_with_baseline_run_rate, months_back=1)
        .dropna(subset="mtd_netsales")
        .withColumns(
            {
                "early_pace": mtd_run_rate,
                "rest": calendar.weight_between(cutoff_day + 1, last_day(first_day)),
            }
        )
        .withColumn("by_early_pace", expr("mtd_netsales + rest * early_pace"))
        .withColumn(
            "by_usual_pace",
            expr("mtd_netsales + rest * coalesce(usual_pace, early_pace)"),
        )
    )

    projection_diff = expr("by_early_pace - by_usual_pace")
    residual = expr("netsales - by_usual_pace")
    least_squares = try_divide(
        F.sum(projection_diff * residual), F.sum(projection_diff * projection_diff)
    )
    fitted_weight = projections.filter(first_day < start).agg(least_squares).first()[0]
    blend_weight = 0.5 if fitted_weight is None else min(max(fitted_weight, 0.0), 1.0)

    forecasts = projections.filter(months.holds(first_day)).withColumns(
        {
            "actual_netsales": col("netsales"),
            "forecast": col("by_usual_pace") + blend_weight * projection_diff,
        }
    )
    straight_line = (
        col("mtd_netsales") * dayofmonth(last_day(first_day)) / observed_days
    )
    log.info(
        "month-end forecast, squared errors: %s",
        compute_squared_errors(forecasts, {"straight_line": straight_line}),
    )
    return forecasts.select(
        "store_code",
        month_label(first_day).alias("month"),
        "mtd_netsales",
        "actual_netsales",
        "forecast",
    )


def forecast_daily_sales(sales: DataFrame, month: date) -> DataFrame:
    """Forecast a month's daily net sales from earlier sales, for stores that traded in the previous month."""
    day = col(DATE_COLUMN)
    start = date_literal(month.replace(day=1))
    daily_sales = _aggregate_store_days(sales)
    history = daily_sales.filter(day < start)
    calendar = TradingCalendar.fit(history)
    actual = daily_sales.select(
        "store_code", DATE_COLUMN, col("netsales").alias("actual")
    )
    prior_year = daily_sales.select(
        "store_code",
        date_add(day, FIFTY_TWO_WEEKS.days).alias(DATE_COLUMN),
        col("netsales").alias("year_ago"),
    )
    forecasts = materialize(
        _aggregate_store_months(history, calendar)
        .transform(_with_baseline_run_rate, months_back=0)
        .filter(col("month") == add_months(start, -1))
        .withColumn(DATE_COLUMN, explode_days(start, date_literal(month_end(month))))
        .join(
            actual.filter(month_start(day) == start),
            ["store_code", DATE_COLUMN],
            "left",
        )
        .join(
            prior_year.filter(month_start(day) == start),
            ["store_code", DATE_COLUMN],
            "left",
        )
        .select(
            "store_code",
            DATE_COLUMN,
            zero_if_null("actual").alias("actual_netsales"),
            zero_if_null("year_ago").alias("last_year_netsales"),
            (greatest("usual_pace", lit(0.0)) * calendar.weight(day)).alias("forecast"),
        )
        .transform(as_doubles)
    )
    baselines = {"last_year": col("last_year_netsales"), "zero": lit(0.0)}
    log.info(
        "daily forecast, squared errors: %s",
        compute_squared_errors(forecasts, baselines),
    )
    return forecasts


def compute_squared_errors(
    forecasts: DataFrame, baselines: Mapping[str, Column]
) -> dict[str, float]:
    """Return the sum of squared errors against ``actual_netsales`` for ``forecast`` and for each baseline."""
    predictions = {"forecast": col("forecast"), **baselines}
    errors = [
        F.sum((prediction - col("actual_netsales")) ** 2).alias(name)
        for name, prediction in predictions.items()
    ]
    return forecasts.agg(*errors).first().asDict()


def _aggregate_store_days(sales: DataFrame) -> DataFrame:
    by_store_day = sales.dropna(subset="store_code").groupBy("store_code", DATE_COLUMN)
    return materialize(
        by_store_day.agg(zero_if_null(F.sum("netsales")).alias("netsales"))
    )


def _aggregate_store_months(
    daily_sales: DataFrame, calendar: TradingCalendar, *extra_aggs: Column
) -> DataFrame:
    months = daily_sales.groupBy(
        "store_code", month_start(DATE_COLUMN).alias("month")
    ).agg(F.sum("netsales").alias("netsales"), *extra_aggs)
    weight = calendar.weight_between(col("month"), last_day("month"))
    return as_doubles(months).withColumn("pace", col("netsales") / weight)


def _with_baseline_run_rate(months: DataFrame, months_back: int) -> DataFrame:
    store_window = Window.partitionBy("store_code").orderBy("month")
    trailing_window = store_window.rowsBetween(
        1 - months_back - _BASELINE_MONTHS, -months_back
    )
    return months.withColumn(
        "usual_pace", percentile("pace", 0.5).over(trailing_window)
    )
