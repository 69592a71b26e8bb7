"""Use fixed-size sketches to estimate non-additive metrics, which cannot be summed from snapshots."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
    year,
)

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_label, month_start
from tillbook.schema import DATE_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
_SKETCHES_PER_YEAR = 16


def estimate_distinct_articles(sales: DataFrame) -> DataFrame:
    """Estimate the monthly and year-to-date number of distinct articles sold, per store and chain-wide.

    One HyperLogLog sketch is built per store and month, then merged for the chain-wide and year-to-date counts.
    """
    store_sketches = (
        sales.dropna(subset="article_code")
        .groupBy("store_code", month_start(DATE_COLUMN).alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("article_code"), _REGISTER_BITS).alias("sketch"),
        )
    )
    scope = when(grouping("store_code") == 1, "chain").otherwise("store")
    monthly_sketches = store_sketches.groupingSets(
        [["store_code", "month"], ["month"]], "store_code", "month"
    ).agg(
        scope.alias("scope"),
        *sum_columns(["row_count"]),
        hll_union_agg("sketch").alias("month_sketch"),
    )
    ytd_window = Window.partitionBy("scope", "store_code", year("month")).orderBy(
        "month"
    )
    return monthly_sketches.withColumn(
        "year_sketch", hll_union_agg("month_sketch").over(ytd_window)
    ).select(
        "scope",
        "store_code",
        month_label("month").alias("month"),
        "row_count",
        _estimate_cardinality("month_sketch").alias("month_articles"),
        _estimate_cardinality("year_sketch").alias("ytd_articles"),
    )


def _estimate_cardinality(sketch: str) -> Column:
    """Estimate the distinct count. The self-union removes an unmerged sketch's dependence on row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_netsales_percentiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of row-level net sales per month and division, without interpolating between values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    values = percentile_approx(
        col("netsales").cast("double"), probabilities, math.ceil(1 / rank_error)
    )
    return (
        sales.groupBy(month_start(DATE_COLUMN).alias("month"), "div")
        .agg(count("netsales").alias("value_count"), values.alias("values"))
        .filter("value_count > 0")
        .select(
            month_label("month").alias("month"),
            "div",
            "value_count",
            *[
                col("values")[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_articles(sales: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every article with at least ``share`` of a year's rows, and none below half that threshold.

    The count error is less than ``share / 4`` of the year's rows. Articles are hash-partitioned across several
    sketches so that no single task has to merge a whole year.
    """
    # A frequent-items sketch has a maximum error of 3.5 * row count / sketch size.
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    top_articles = expr(f"approx_top_k(article_code, {top_k}, {max_items_tracked})")
    sketch_id = pmod(xxhash64("article_code"), lit(_SKETCHES_PER_YEAR))
    return (
        sales.dropna(subset="article_code")
        .groupBy(year(DATE_COLUMN).alias("sale_year"), sketch_id.alias("sketch_no"))
        .agg(count("*").alias("row_count"), top_articles.alias("top"))
        .withColumn(
            "year_rows", F.sum("row_count").over(Window.partitionBy("sale_year"))
        )
        .select(
            "sale_year",
            inline("top").alias("article_code", "estimated_rows"),
            "year_rows",
        )
        .filter(col("estimated_rows") >= col("year_rows") * (0.75 * share))
    )
