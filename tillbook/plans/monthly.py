"""Month close: store one partition per month, built from that month's latest month-to-date snapshot."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import SNAPSHOT_KINDS, Period, month_end
from tillbook.operators.close import aggregate_by_month
from tillbook.operators.presentation import sort_by_keys, with_year_suffix
from tillbook.plans.daily import landed, run_daily, recompute_snapshots
from tillbook.sources.published import PublishedTable
from tillbook.sources.sales_csv import CsvLayout
from tillbook.sources.stores import month_partition, month_store, snapshot_store

ALL_TIME = Period(date.min, date.max)


def get_closing_dates(snapshots: PublishedTable, period: Period) -> dict[date, date]:
    """Map each month that overlaps ``period`` to the date of its latest month-to-date snapshot, if it has one."""
    mtd_dates = sorted(as_of for kind, as_of in snapshots.partitions() if kind == "mtd")
    latest = {as_of.replace(day=1): as_of for as_of in mtd_dates}
    first_month = period.first.replace(day=1)
    return {
        month: as_of
        for month, as_of in latest.items()
        if first_month <= month <= period.last and not period.is_empty
    }


def run_month_close(
    spark: SparkSession, snapshot_folder: str, first_month: date, run_date: date
) -> PublishedTable:
    """Close every month from ``first_month`` through the month of ``run_date``, reading only the closing snapshots.

    The open month is closed provisionally and overwritten by the next run. Months without a
    snapshot are skipped. The output is stored alongside the snapshots.
    """
    snapshots = snapshot_store(spark, snapshot_folder)
    months = month_store(spark, snapshot_folder)
    _close_months(
        months,
        snapshots,
        get_closing_dates(
            snapshots, Period(first_month.replace(day=1), run_date)
        ).values(),
    )
    return months


def refresh_closed_months(spark: SparkSession, folder: str) -> None:
    """Recompute closed months whose latest snapshot version differs from the one they were built from."""
    snapshots = snapshot_store(spark, folder)
    months = month_store(spark, folder)
    closed = set(months.partitions())
    closing_dates = (
        as_of
        for as_of in get_closing_dates(snapshots, ALL_TIME).values()
        if month_partition(as_of) in closed
    )
    changed = [
        as_of
        for as_of in closing_dates
        if months.note(month_partition(as_of)) != snapshots.version(("mtd", as_of))
    ]
    _close_months(months, snapshots, changed)


def run_daily_and_close(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    start_date: date,
    run_date: date,
    leap_rule: str = "empty",
    layout: CsvLayout = CsvLayout(),
    landed_by: datetime | None = None,
) -> PublishedTable:
    """Build daily snapshots from the sales CSV files, then run the month close."""
    run_daily(
        spark,
        input_folder,
        output_folder,
        start_date,
        run_date,
        leap_rule,
        layout,
        landed_by,
    )
    return run_month_close(spark, output_folder, start_date, run_date)


def backfill_month_ends(
    sales: DataFrame,
    folder: str,
    period: Period,
    leap_rule: str = "empty",
    landed_by: datetime | None = None,
) -> PublishedTable:
    """Store the snapshots of each month's last day in the period, and close the months from them.

    Retention keeps only these snapshots for old months, so a multi-year backfill can skip the other days.
    """
    spark = sales.sparkSession
    targets = [
        (kind, min(month_end(month), period.last))
        for month in period.months()
        for kind in SNAPSHOT_KINDS
    ]
    if targets:
        recompute_snapshots(
            landed(sales, landed_by),
            snapshot_store(spark, folder),
            targets,
            leap_rule,
            landed_by,
        )
    return run_month_close(spark, folder, period.first, period.last)


def read_closed_month(spark: SparkSession, folder: str, month: date) -> DataFrame:
    """Read one closed month for display, sorted by key and with year-suffixed column names."""
    df = month_store(spark, folder).read([month_partition(month)]).drop("as_of")
    return sort_by_keys(with_year_suffix(df, month.year))


def _close_months(
    months: PublishedTable, snapshots: PublishedTable, closing_dates: Collection[date]
) -> None:
    if closing_dates:
        versions = {
            month_partition(as_of): snapshots.version(("mtd", as_of))
            for as_of in closing_dates
        }
        months.replace(
            aggregate_by_month(
                snapshots.read(("mtd", as_of) for as_of in closing_dates)
            ),
            versions,
            notes=versions,
        )
