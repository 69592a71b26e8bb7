"""Completeness and consistency checks for stored snapshots.

The list of snapshots has at most two rows per calendar day, regardless of snapshot size. Window
functions and broadcasts in this module are applied only to that list.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    month,
    size,
    when,
)

from tillbook.functions.amounts import zero_if_null, sum_where
from tillbook.functions.dates import (
    explode_days,
    month_label,
    month_start,
    period_start,
)
from tillbook.functions.periods import SNAPSHOT_KINDS, Period, date_literal
from tillbook.schema import HEADLINE_MEASURES, KEYS


def audit_snapshot_availability(snapshots: DataFrame, days: Period) -> DataFrame:
    """Return the snapshot size, latest available snapshot date and month-close flag for each kind and day."""
    sizes = snapshots.groupBy("kind", "as_of").agg(
        count("*").alias("row_count"), count_distinct("store_code").alias("store_count")
    )
    date_spine = (
        snapshots.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(SNAPSHOT_KINDS))).alias("kind"))
        .withColumn(
            "as_of", explode_days(date_literal(days.first), date_literal(days.last))
        )
    )
    as_of = col("as_of")
    latest_snapshot_date = F.max(when(col("row_count").isNotNull(), as_of))
    month_close_date = latest_snapshot_date.over(
        Window.partitionBy("kind", month_start(as_of))
    )
    return (
        date_spine.join(sizes, ["kind", "as_of"], "full")
        .select(
            "kind",
            "as_of",
            month_label(as_of).alias("month"),
            zero_if_null("row_count").alias("row_count"),
            zero_if_null("store_count").alias("store_count"),
            latest_snapshot_date.over(Window.partitionBy("kind").orderBy(as_of)).alias(
                "latest_available"
            ),
            ((col("kind") == "mtd") & as_of.eqNullSafe(month_close_date)).alias(
                "closes_month"
            ),
        )
        .filter(days.holds(as_of))
    )


def reconcile_snapshots(snapshots: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return groups whose YTD net sales differ from the previous month's closing YTD plus the current MTD.

    A date is checked only if all required snapshots exist. January needs no opening snapshot.
    """
    as_of = col("as_of")
    dates = snapshots.groupBy("as_of").agg(collect_set("kind").alias("kinds"))
    opening_dates = dates.filter(array_contains("kinds", "ytd")).select(
        as_of.alias("opened")
    )
    eligible_dates = (
        dates.filter(size("kinds") == len(SNAPSHOT_KINDS))
        .join(opening_dates, col("opened") == date_sub(month_start(as_of), 1), "left")
        .filter(col("opened").isNotNull() | (month(as_of) == 1))
        .select(
            as_of.alias("checked"),
            when(month(as_of) > 1, col("opened")).alias("opened"),
        )
    )
    roles = eligible_dates.selectExpr(
        "checked",
        "stack(3, 'ytd', 'ytd', checked, 'opening', 'ytd', opened, 'mtd', 'mtd', checked) AS (role, kind, as_of)",
    )
    role_totals = [
        zero_if_null(sum_where(col("role") == role, "netsales_cur")).alias(
            f"{role}_value"
        )
        for role in ("ytd", "opening", "mtd")
    ]
    return (
        snapshots.join(broadcast(roles), ["kind", "as_of"])
        .groupBy(col("checked").alias("as_of"), *KEYS)
        .agg(*role_totals)
        .withColumn(
            "difference", expr("round(ytd_value - opening_value - mtd_value, 4)")
        )
        .filter(F.abs("difference") > tolerance)
    )


def diff_snapshots(
    snapshots: DataFrame, measures: Sequence[str] = HEADLINE_MEASURES
) -> DataFrame:
    """Return groups added, removed or changed since the previous snapshot in the same year or month.

    Each row is added at its own snapshot date and subtracted at the next, which avoids a self-join.
    """
    kind = col("kind")
    as_of = col("as_of")
    is_new = col("is_new")
    period = coalesce(
        *[when(kind == name, period_start(as_of, name)) for name in SNAPSHOT_KINDS]
    )
    prev_date = lag(as_of).over(Window.partitionBy(kind, period).orderBy(as_of))
    date_pairs = (
        snapshots.select("kind", "as_of")
        .distinct()
        .select(kind, as_of.alias("step"), prev_date.alias("prev_as_of"))
    )
    roles = date_pairs.selectExpr(
        "*", "stack(2, step, true, prev_as_of, false) AS (as_of, is_new)"
    )

    def compute_delta(name: str) -> Column:
        new, old = (
            zero_if_null(sum_where(condition, f"{name}_cur"))
            for condition in (is_new, ~is_new)
        )
        return F.round(new - old, 4).alias(f"{name}_change")

    change_type = (
        when(F.min(is_new), "added")
        .when(~F.max(is_new), "removed")
        .otherwise("changed")
    )
    has_changed = reduce(
        or_,
        (col(f"{name}_change") != 0 for name in measures),
        col("movement") != "changed",
    )
    return (
        snapshots.join(broadcast(roles), ["kind", "as_of"])
        .groupBy("kind", col("step").alias("as_of"), "prev_as_of", *KEYS)
        .agg(change_type.alias("movement"), *map(compute_delta, measures))
        .filter(has_changed)
    )
