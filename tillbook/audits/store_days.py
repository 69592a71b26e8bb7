"""Gap and outlier detection for daily store sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    collect_set,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lead,
    size,
    sort_array,
    struct,
    transform,
    weekday,
    when,
    year,
)

from tillbook.functions.amounts import zero_if_null, sum_columns
from tillbook.functions.dates import explode_months, month_start
from tillbook.schema import DATE_COLUMN
from tillbook.workspace import materialize


def find_delivery_gaps(sales: DataFrame) -> DataFrame:
    """Find gaps between each store's sales dates and count the gap days on which any other store had sales."""
    store_days = materialize(
        sales.select("store_code", DATE_COLUMN).dropna().distinct()
    )
    next_sale_date = lead(DATE_COLUMN).over(
        Window.partitionBy("store_code").orderBy(DATE_COLUMN)
    )
    gap_start = col("gap_from")
    gap_end = col("gap_to")
    gaps = store_days.select(
        "store_code",
        date_add(DATE_COLUMN, 1).alias("gap_from"),
        date_sub(next_sale_date, 1).alias("gap_to"),
    )
    # One row per calendar month with at most 31 dates: small enough to broadcast at any data size.
    chain_calendar = store_days.groupBy(month_start(DATE_COLUMN).alias("month")).agg(
        collect_set(DATE_COLUMN).alias("open_days")
    )
    active_days_in_gap = array_size(
        F.filter("open_days", lambda day: day.between(gap_start, gap_end))
    )
    return (
        gaps.withColumn("month", explode_months(gap_start, gap_end))
        .join(broadcast(chain_calendar), "month", "left")
        .groupBy(
            "store_code",
            "gap_from",
            "gap_to",
            (datediff(gap_end, gap_start) + 1).alias("gap_days"),
        )
        .agg(
            zero_if_null(F.sum(active_days_in_gap))
            .cast("int")
            .alias("chain_active_days")
        )
    )


def find_outlier_days(
    sales: DataFrame, min_peers: int = 8, threshold: int = 5
) -> DataFrame:
    """Find daily store totals more than ``threshold`` median absolute deviations (MAD) from their peer median.

    Peers share the same store, year and weekday, so each group has at most 53 totals.
    """
    days = col("days")
    median = col("median_netsales")
    mad = col("mad")
    deviation = col("netsales") - median
    return (
        sales.groupBy("store_code", DATE_COLUMN)
        .agg(*sum_columns(["netsales"]))
        .dropna(subset="netsales")
        .groupBy("store_code", year(DATE_COLUMN), weekday(DATE_COLUMN))
        .agg(collect_list(struct(DATE_COLUMN, "netsales")).alias("days"))
        .filter(size(days) >= min_peers)
        .transform(_with_median, "median_netsales", days["netsales"])
        .transform(
            _with_median,
            "mad",
            transform(days, lambda day: F.abs(day["netsales"] - median)),
        )
        .select("store_code", inline(days), size(days).alias("peer_days"), median, mad)
        .filter(F.abs(deviation) > when(mad > 0, mad * threshold))
        .withColumn("score", deviation.cast("double") / mad.cast("double"))
    )


def _with_median(rows: DataFrame, name: str, values: Column) -> DataFrame:
    """Add the median of the ``values`` array as a decimal column.

    Spark's built-in median returns a double, whose rounding error could misclassify a value exactly on the threshold.
    """
    middle_pair_sum = expr(
        "ordered[int((size(ordered) - 1) / 2)] + ordered[int(size(ordered) / 2)]"
    )
    return rows.withColumn("ordered", sort_array(values)).withColumn(
        name, middle_pair_sum * Decimal("0.5")
    )
