"""Compute month-end and quarter-end closing totals from month-to-date snapshots.

Snapshots are cumulative, so a month's latest snapshot covers the whole month. Closing totals propagate nulls:
if any value in a group is null, the total is null rather than understated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    date_format,
    expr,
    trunc,
)

from tillbook.functions.amounts import sum_columns_strict
from tillbook.functions.dates import month_label, month_name, month_start
from tillbook.schema import CLOSE_COLUMNS, KEYS


def get_latest_date_per_month(df: DataFrame) -> DataFrame:
    """Return the latest ``as_of`` per ``month_start``: one row per calendar month, regardless of snapshot size."""
    return df.groupBy(month_start("as_of").alias("month_start")).agg(
        F.max("as_of").alias("as_of")
    )


def get_closing_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return all rows of each month's latest month-to-date snapshot."""
    mtd_df = snapshots.filter(col("kind") == "mtd")
    return mtd_df.join(
        broadcast(get_latest_date_per_month(mtd_df)), "as_of", "left_semi"
    ).select(*snapshots.columns)


def aggregate_by_month(closing_snapshots: DataFrame) -> DataFrame:
    """Aggregate to one row per snapshot date and group, labelled with the month."""
    totals = closing_snapshots.groupBy("as_of", *KEYS).agg(
        *sum_columns_strict(CLOSE_COLUMNS)
    )
    labels = [
        month_label("as_of").alias("month"),
        month_name("as_of").alias("month_name"),
    ]
    return totals.select(*KEYS, *CLOSE_COLUMNS, *labels, "as_of")


def aggregate_by_quarter(closing_snapshots: DataFrame) -> DataFrame:
    """Aggregate to one row per quarter and group. The ``known_netsales_*`` columns sum only the non-null values."""
    month_count = bit_count(bit_or(expr("shiftleft(1, month(as_of))")))
    non_null_sums = [
        F.sum(name).alias(f"known_{name}") for name in ("netsales_prev", "netsales_cur")
    ]
    return (
        closing_snapshots.groupBy(trunc("as_of", "quarter").alias("quarter"), *KEYS)
        .agg(
            month_count.alias("month_count"),
            *sum_columns_strict(CLOSE_COLUMNS),
            *non_null_sums,
        )
        .withColumn("quarter", date_format("quarter", "yyyy-'Q'Q"))
    )
