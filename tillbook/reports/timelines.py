"""Time series reports: weekly, monthly and rolling annual sales."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    greatest,
    inline,
    lit,
    month,
    row_number,
    struct,
    year,
)

from tillbook.functions.amounts import zero_if_null, sum_where, sum_columns
from tillbook.functions.dates import month_label, month_start, period_start
from tillbook.functions.periods import Comparison, Period, date_literal, in_any_period
from tillbook.operators.compare import align_months
from tillbook.operators.spans import compute_running_balances, explode_spans
from tillbook.operators.sweep import compute_daily_comparisons
from tillbook.schema import DATE_COLUMN, HEADLINE_MEASURES, SIDES, paired_column_names


def compare_weeks_to_date(
    sales: DataFrame,
    days: Period,
    keys: Sequence[str],
    measures: Sequence[str] = HEADLINE_MEASURES,
) -> DataFrame:
    """Compare each day's week-to-date totals with the same weekdays 52 weeks earlier."""
    week_start = period_start(col("as_of"), "wtd").alias("week_start")
    return compute_daily_comparisons(sales, days, ["wtd"], keys, measures).select(
        "as_of", week_start, *keys, *paired_column_names(measures)
    )


def get_rolling_sales_period(days: Period, length: int = 365) -> Period:
    """Return the sales date range needed to compute rolling totals for the given as-of dates."""
    return Period(days.first - timedelta(days=2 * length - 1), days.last)


def compute_rolling_totals(
    sales: DataFrame,
    days: Period,
    keys: Sequence[str],
    measures: Sequence[str] = ("netsales", "profit"),
    length: int = 365,
) -> DataFrame:
    """Compute totals for the ``length`` days ending on each as-of date and for the preceding ``length`` days.

    Each daily total produces three deltas regardless of window length: it enters the current window, shifts
    to the previous one, then expires. Counts are tracked too, to distinguish an empty window from a zero total.
    """
    counts = {f"{name}_values": F.count(name) for name in measures} | {"days": lit(1)}
    daily_totals = (
        sales.filter(get_rolling_sales_period(days, length).holds(col(DATE_COLUMN)))
        .groupBy(*keys, DATE_COLUMN)
        .agg(
            *sum_columns(measures),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    value_columns = [*measures, *counts]

    def build_event(offset_days: int, **signs: int) -> Column:
        from_day = greatest(
            date_add(DATE_COLUMN, offset_days), date_literal(days.first)
        ).alias("from_day")
        return struct(from_day, *[lit(signs[side]).alias(side) for side in SIDES])

    events = array(
        build_event(0, cur=1, prev=0),
        build_event(length, cur=-1, prev=1),
        build_event(2 * length, cur=0, prev=-1),
    )
    deltas = (
        daily_totals.select(
            *keys,
            *value_columns,
            inline(events),
            date_literal(days.last).alias("to_day"),
        )
        .filter("from_day <= to_day")
        .groupBy(*keys, "from_day", "to_day")
        .agg(
            *[
                F.expr(f"sum({name} * tinyint({side})) AS {name}_{side}")
                for name in value_columns
                for side in SIDES
            ]
        )
    )
    total_exprs = [
        f"if({name}_values_{side} > 0, {name}_{side}, NULL) AS {name}_{side}"
        for name in measures
        for side in SIDES
    ]
    return explode_spans(
        compute_running_balances(deltas, keys, paired_column_names(value_columns))
        .filter("days_cur > 0 OR days_prev > 0")
        .selectExpr(
            "from_day",
            "to_day",
            *[f"`{key}`" for key in keys],
            *total_exprs,
            "int(days_cur) AS selling_days",
        )
    )


def pivot_months(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot net sales per year and group into the month columns ``m01`` to ``m12``."""
    monthly_totals = sales.groupBy(*keys, month_start(DATE_COLUMN).alias("month")).agg(
        *sum_columns(["netsales"])
    )
    month_columns = [
        sum_where(month("month") == n, "netsales").alias(f"m{n:02d}")
        for n in range(1, 13)
    ]
    return monthly_totals.groupBy(year("month").alias("sale_year"), *keys).agg(
        *month_columns, F.sum("netsales").alias("year_total")
    )


def compute_monthly_vat(sales: DataFrame) -> DataFrame:
    """Compute net sales by tax status and VAT (charged, refunded, net YTD) per store, system and month."""
    vat = col("ppn")
    aggregates = {
        "taxed_netsales": sum_where(vat != 0, "netsales"),
        "exempt_netsales": sum_where(vat == 0, "netsales"),
        "unknown_netsales": sum_where(vat.isNull(), "netsales"),
        "ppn_charged": sum_where(vat > 0, "ppn"),
        "ppn_refunded": -sum_where(vat < 0, "ppn"),
    }
    ytd_window = Window.partitionBy("store_code", "system", year("month")).orderBy(
        "month"
    )
    return (
        sales.groupBy("store_code", "system", month_start(DATE_COLUMN).alias("month"))
        .agg(*[zero_if_null(expr).alias(name) for name, expr in aggregates.items()])
        .withColumn(
            "ppn_ytd", F.sum(F.expr("ppn_charged - ppn_refunded")).over(ytd_window)
        )
        .withColumn("month", month_label("month"))
    )


def find_decline_streaks(
    sales: DataFrame, months: Comparison, keys: Sequence[str], min_months: int = 3
) -> DataFrame:
    """Find each group's streaks of at least ``min_months`` consecutive months of year-over-year decline."""
    monthly_totals = (
        sales.filter(in_any_period(col(DATE_COLUMN), months))
        .groupBy(*keys, month_start(DATE_COLUMN).alias("month"))
        .agg(*sum_columns(["netsales"]))
    )
    declining_months = (
        align_months(monthly_totals, months.cur, keys, ["netsales"])
        .groupBy(*keys, "month")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in paired_column_names(["netsales"])
            ]
        )
        .filter("netsales_prev > 0 AND netsales_cur < netsales_prev")
    )
    # Gaps and islands: month minus row number is constant across consecutive months, so it identifies the streak.
    streak_id = add_months(
        "month", -row_number().over(Window.partitionBy(*keys).orderBy("month"))
    )
    return (
        declining_months.withColumn("run", streak_id)
        .groupBy(*keys, "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum(F.expr("netsales_prev - netsales_cur")).alias("shortfall"),
            (F.max("month") == date_literal(months.cur.last.replace(day=1))).alias(
                "ongoing"
            ),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )
