"""Row-level sales audits, aggregated by store and month."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    last_day,
    lit,
    struct,
)

from tillbook.functions.amounts import zero_if_null, sum_where, sum_columns
from tillbook.functions.dates import month_label, month_start
from tillbook.functions.text import fingerprint
from tillbook.operators.typed import parse_sales
from tillbook.schema import DATE_COLUMN, FIELDS

# Residual expression for each rule; it evaluates to zero when a row's measures are consistent.
BALANCE_RULES = {"vat": "sales - netsales - ppn", "profit": "netsales - cogs - profit"}


def audit_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Report row counts and net sales before and after deduplicating on the raw text of every field."""
    per_file = (
        parse_sales(raw.withColumn("content", fingerprint(FIELDS)))
        .groupBy("content", "store_code", DATE_COLUMN, "netsales", "source_file")
        .agg(count("*").alias("copies"), F.sum("netsales").alias("delivered"))
    )
    deduplicated = per_file.groupBy(
        "content", "store_code", DATE_COLUMN, "netsales"
    ).agg(*sum_columns(["copies", "delivered"]), count("*").alias("files"))
    return _aggregate_by_store_month(
        deduplicated,
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_rows"),
        count_if(col("files") > 1).alias("cross_file_rows"),
        F.sum("delivered").alias("netsales"),
        F.sum("netsales").alias("distinct_netsales"),
    )


def audit_measure_balance(
    sales: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Count the rows that pass, fail or have a null measure for each rule in ``BALANCE_RULES``."""

    def summarize_rule(rule: str) -> Column:
        residual = col(f"{rule}_gap")
        return struct(
            lit(rule).alias("rule"),
            count_if(residual <= tolerance).alias("passed_rows"),
            count_if(residual > tolerance).alias("failed_rows"),
            count_if(residual.isNull()).alias("unknown_rows"),
            zero_if_null(sum_where(residual > tolerance, f"{rule}_gap")).alias(
                "failed_amount"
            ),
        )

    residuals = sales.withColumns(
        {f"{rule}_gap": F.abs(F.expr(expr)) for rule, expr in BALANCE_RULES.items()}
    )
    summaries = _aggregate_by_store_month(
        residuals, array(*map(summarize_rule, BALANCE_RULES)).alias("rules")
    )
    return summaries.select("store_code", "month", inline("rules"))


def audit_late_arrivals(sales: DataFrame, refresh_days: int = 5) -> DataFrame:
    """Report monthly net sales one day after month end, after the trailing refresh, and with all rows included."""
    arrival_date = col("landed_at").cast("date")
    lag = datediff(arrival_date, DATE_COLUMN)
    after_month_end = datediff(arrival_date, last_day(DATE_COLUMN))
    return _aggregate_by_store_month(
        sales,
        sum_where(after_month_end <= 1, "netsales").alias("netsales_day1"),
        sum_where(after_month_end <= refresh_days, "netsales").alias(
            f"netsales_day{refresh_days}"
        ),
        F.sum("netsales").alias("netsales_final"),
        count("*").alias("row_count"),
        count_if(lag > refresh_days).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
    )


def _aggregate_by_store_month(df: DataFrame, *aggregates: Column) -> DataFrame:
    grouped = df.groupBy("store_code", month_start(DATE_COLUMN).alias("month")).agg(
        *aggregates
    )
    return grouped.withColumn("month", month_label("month"))
