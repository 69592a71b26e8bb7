"""Fit a linear trend with one intercept per calendar month to each group's monthly net sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    map_from_entries,
    month,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    year,
    zip_with,
)

from tillbook.functions.amounts import zero_if_null
from tillbook.functions.dates import month_start
from tillbook.functions.periods import Period
from tillbook.schema import DATE_COLUMN


def fit_seasonal_trends(
    sales: DataFrame, period: Period, keys: Sequence[str], min_months: int = 6
) -> DataFrame:
    """Return each group's least-squares monthly ``slope``, ``rmse`` and ``next_month`` forecast.

    Months without sales count as zero. All groups share the same time axis, so the fit has a closed
    form: with time centred within each calendar month, the slope is a fixed weighted sum of the values.
    """
    num_months = len(period.months())
    if num_months <= 12:
        raise ValueError("telling trend from season takes more than twelve months")
    seasons = [range(start, num_months, 12) for start in range(12)]
    centred = [
        t - sum(seasons[t % 12]) / len(seasons[t % 12]) for t in range(num_months + 1)
    ]
    time = lit(centred[:num_months])
    next_time = centred[num_months]

    def sum_array(terms):
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    month_index = (
        (year("month") - period.first.year) * 12 + month("month") - period.first.month
    )
    series = (
        sales.filter(period.holds(col(DATE_COLUMN)))
        .groupBy(*keys, month_start(DATE_COLUMN).alias("month"))
        .agg(F.sum("netsales").cast("double").alias("netsales"))
        .groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct(month_index, "netsales"))).alias(
                "sold"
            )
        )
        .withColumn("active_months", size("sold"))
        .filter(col("active_months") >= min_months)
        .withColumn(
            "y",
            transform(
                lit(list(range(num_months))),
                lambda t: zero_if_null(try_element_at("sold", t)),
            ),
        )
    )
    y = col("y")
    slope = col("slope")
    intercepts = col("levels")
    fitted = series.withColumns(
        {
            "slope": sum_array(zip_with(y, time, lambda value, t: value * t))
            / sum(t * t for t in centred[:num_months]),
            "levels": array(
                *[sum(y[t] for t in season) / len(season) for season in seasons]
            ),
        }
    )
    squared_errors = transform(
        y, lambda value, t: (value - intercepts[t % 12] - slope * time[t]) ** 2
    )
    results = {
        "slope": slope,
        "rmse": sqrt(sum_array(squared_errors) / num_months),
        "next_month": intercepts[num_months % 12] + slope * next_time,
    }
    return fitted.select(
        *keys,
        "active_months",
        *[F.round(value, 6).alias(name) for name, value in results.items()]
    )
