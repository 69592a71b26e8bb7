"""Deduplication and restatement of store days that were resent after a correction.

A *delivery* is the set of rows for one store day that share ``landed_at`` and ``source_file``. It covers
the whole day. The latest delivery takes precedence, with ties broken by file name in descending order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, when

from tillbook.functions.amounts import zero_if_null, sum_columns
from tillbook.functions.periods import SNAPSHOT_KINDS, Period
from tillbook.operators.joins import null_safe_join
from tillbook.operators.sweep import compute_daily_comparisons
from tillbook.schema import DATE_COLUMN, SIDES

STORE_DAY_KEYS = ("store_code", DATE_COLUMN)
DELIVERY_KEYS = ("landed_at", "source_file")


def get_latest_delivery(
    deliveries: DataFrame, order_by: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Return the latest delivery for each store day, given one row per delivery. Null delivery keys rank last."""
    latest_first = Window.partitionBy(*STORE_DAY_KEYS).orderBy(
        *map(desc_nulls_last, order_by)
    )
    ranked = deliveries.withColumn("_place", row_number().over(latest_first))
    return ranked.filter("_place = 1").drop("_place")


def compute_restated_totals(
    sales: DataFrame, resends: DataFrame, days: Period
) -> DataFrame:
    """Compute each store's period-to-date net sales before and after the resends, keeping only changed rows."""
    original = sales.groupBy(*STORE_DAY_KEYS).agg(F.sum("netsales").alias("before"))
    deliveries = (
        resends.dropna(subset="store_code")
        .groupBy(*STORE_DAY_KEYS, *DELIVERY_KEYS)
        .agg(*sum_columns(["netsales"]))
    )
    store_days = null_safe_join(
        original, get_latest_delivery(deliveries), STORE_DAY_KEYS, "full"
    ).withColumn(
        "after",
        when(col("source_file").isNull(), col("before")).otherwise(col("netsales")),
    )
    comparisons = compute_daily_comparisons(
        store_days, days, SNAPSHOT_KINDS, ("store_code",), ("before", "after")
    )
    total_columns = [
        f"{version}_{side}" for side in SIDES for version in ("before", "after")
    ]
    filled = comparisons.select(
        "kind",
        "as_of",
        "store_code",
        *[zero_if_null(name).alias(name) for name in total_columns],
    )
    return filled.filter("before_cur <> after_cur OR before_prev <> after_prev")
