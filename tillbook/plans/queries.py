"""Batch jobs that run on the input tables in ``data_dir``.

Each job writes to a new folder under ``spark.checkpoint.dir`` and returns its stored output.
"""

from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tillbook.functions.file_names import archive_file_name
from tillbook.functions.periods import SNAPSHOT_KINDS, Period, until_yesterday
from tillbook.operators.presentation import (
    as_doubles,
    with_year_labels,
    with_year_suffix,
)
from tillbook.operators.sweep import get_required_sales_periods
from tillbook.operators.typed import prepare_rows_for_load
from tillbook.plans import daily, exports, loading, mirror, monthly, restating
from tillbook.plans.corrections import CorrectedSalesTable
from tillbook.plans.daily_totals import (
    read_current_totals,
    load_new_files,
    store_snapshots_from_totals,
)
from tillbook.plans.descriptions import store_description_history
from tillbook.plans.retention import apply_retention_policy
from tillbook.schema import FIELDS
from tillbook.sources import csv_export, sales_csv
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import month_store, snapshot_store, typed_sales_store
from tillbook.sources.tables import ARCHIVE_YEAR, read_sales, read_snapshots, read_table
from tillbook.workspace import new_folder, scratch_folder

START_DATE = date(2020, 3, 10)
DAILY_RUN_DATE = date(2020, 4, 6)
# The day after the last snapshot in the archive.
ARCHIVE_RUN_DATE = date(2020, 6, 19)
CLOSED_HISTORY = Period(date(2020, 1, 1), date(2021, 3, 31))


def _store_from_archive(
    spark: SparkSession, data_dir: str, folder: str
) -> PublishedTable:
    store = snapshot_store(spark, folder)
    daily.import_snapshots(read_snapshots(spark, data_dir), store)
    return store


def _landed_before(day: date) -> Column:
    return col("landed_at") < expr(f"TIMESTAMP_NTZ '{day}'")


def _closed_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_folder(spark, "close")
    _store_from_archive(spark, data_dir, folder)
    return (
        monthly.run_month_close(
            spark, folder, date(ARCHIVE_YEAR, 1, 1), ARCHIVE_RUN_DATE
        )
        .read()
        .drop("as_of")
    )


def daily_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job for April 6, 2020, building snapshots from CSV files."""
    with scratch_folder(spark, "delivery") as landing_dir:
        csv_dir = f"{landing_dir.path}/files"
        output_dir = new_folder(spark, "daily")
        csv_export.write_sales_files(
            read_table(spark, data_dir, "article_sales"), csv_dir, compression="gzip"
        )
        store = daily.run_daily(
            spark,
            csv_dir,
            output_dir,
            START_DATE,
            DAILY_RUN_DATE,
            layout=csv_export.EXPORT_LAYOUT,
        )
    return with_year_suffix(store.read(), START_DATE.year)


def month_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each month in the archive from its latest month-to-date snapshot."""
    return with_year_suffix(_closed_from_archive(spark, data_dir), ARCHIVE_YEAR)


def csv_to_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw CSV exports through daily snapshots to closed months."""
    with scratch_folder(spark, "delivery") as landing_dir:
        csv_dir = f"{landing_dir.path}/files"
        output_dir = new_folder(spark, "close")
        layout = csv_export.LINES_LAYOUT
        csv_export.write_lines_as_files(
            read_table(spark, data_dir, "csv_lines"), csv_dir
        )
        months = monthly.run_daily_and_close(
            spark, csv_dir, output_dir, START_DATE, ARCHIVE_RUN_DATE, layout=layout
        )
    return with_year_suffix(months.read().drop("as_of"), START_DATE.year)


def csv_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales files of all layouts into one raw DataFrame and register a ``sales_<yy>`` view per year."""
    csv_dir = new_folder(spark, "sales-files")
    csv_export.write_lines_as_files(read_table(spark, data_dir, "csv_lines"), csv_dir)
    raw = sales_csv.register_sales_files(spark, csv_dir, csv_export.LINES_LAYOUT)
    return raw.select(col("source_file").alias("file_name"), "file_year", *FIELDS)


def trailing_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five-day lookback period of the March 15, 2020 run and return all stored snapshots."""
    store = _store_from_archive(spark, data_dir, new_folder(spark, "refresh"))
    days = daily.get_lookback_period(date(2020, 3, 15))
    daily.store_snapshots(
        read_sales(spark, data_dir, get_required_sales_periods(days)), store, days
    )
    return with_year_suffix(store.read(), ARCHIVE_YEAR)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the March 10-31, 2020 backfill, labelling snapshots ``kept`` if already complete, else ``computed``."""
    store = _store_from_archive(spark, data_dir, new_folder(spark, "resume"))
    days = Period(START_DATE, date(2020, 3, 31))
    computed = daily.resume_backfill(
        read_sales(spark, data_dir, get_required_sales_periods(days)), store, days
    )
    origin = when(daily.is_in_snapshots(computed), "computed").otherwise("kept")
    return with_year_suffix(
        store.read(daily.list_snapshots_in_period(days)), ARCHIVE_YEAR
    ).withColumn("origin", origin)


def full_year_backfill(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Backfill snapshots for every day of ``year`` and return their control totals."""
    store = snapshot_store(spark, new_folder(spark, "backfill"))
    days = Period(date(year, 1, 1), date(year, 12, 31))
    daily.store_snapshots(
        read_sales(spark, data_dir, get_required_sales_periods(days)), store, days
    )
    return with_year_suffix(daily.compute_control_totals(store.read()), year)


def month_end_backfill(
    spark: SparkSession, data_dir: str, days: Period = CLOSED_HISTORY
) -> DataFrame:
    """Backfill the closed months in ``days`` (from January 2020 by default) using only month-end snapshots."""
    sales = read_sales(spark, data_dir, get_required_sales_periods(days))
    return monthly.backfill_month_ends(
        sales, new_folder(spark, "month-ends"), days
    ).read()


def year_rollover_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots across the 2020/2021 year boundary, labelling each with its current and prior year."""
    store = snapshot_store(spark, new_folder(spark, "rollover"))
    days = until_yesterday(date(2020, 12, 30), date(2021, 1, 4))
    daily.store_snapshots(
        daily.select_sales_by_file_year(
            read_table(spark, data_dir, "article_sales"), days
        ),
        store,
        days,
    )
    return with_year_labels(store.read())


def snapshot_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the June 17, 2020 snapshots forward through July 2 without rescanning the full year."""
    store = snapshot_store(spark, new_folder(spark, "roll-forward"))
    opening_date = date(2020, 6, 17)
    end_date = date(2020, 7, 2)
    opening_files = [archive_file_name(kind, opening_date) for kind in SNAPSHOT_KINDS]
    daily.import_snapshots(
        read_snapshots(spark, data_dir).filter(col("file_name").isin(opening_files)),
        store,
    )
    sales = read_sales(
        spark, data_dir, daily.get_incremental_sales_periods(opening_date, end_date)
    )
    return with_year_suffix(
        store.read(daily.roll_forward(sales, store, opening_date, end_date)),
        ARCHIVE_YEAR,
    )


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots for the April 6, 2020 run and a refresh three days later, then merge all late-arriving rows."""
    folder = new_folder(spark, "late-rows")
    refresh_date = DAILY_RUN_DATE + timedelta(days=3)
    raw = read_table(spark, data_dir, "article_sales")
    store = snapshot_store(spark, folder)
    initial_period = until_yesterday(START_DATE, DAILY_RUN_DATE)
    runs = {
        DAILY_RUN_DATE: initial_period,
        refresh_date: daily.get_lookback_period(refresh_date),
    }
    for run_date, days in runs.items():
        cutoff = datetime.combine(run_date, time())
        daily.store_snapshots(
            daily.select_sales_by_file_year(raw, days), store, days, landed_by=cutoff
        )
    restating.add_late_sales(
        daily.select_sales_by_file_year(raw, until_yesterday(START_DATE, refresh_date)),
        folder,
    )
    return with_year_suffix(snapshot_store(spark, folder).read(), START_DATE.year)


def resent_to_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the snapshots with resent store-days and return the refreshed closed months for March to June 2020."""
    folder = new_folder(spark, "restated")
    load_new_files(read_table(spark, data_dir, "article_sales"), folder)
    store_snapshots_from_totals(
        spark, folder, until_yesterday(START_DATE, ARCHIVE_RUN_DATE)
    )
    monthly.run_month_close(spark, folder, START_DATE, ARCHIVE_RUN_DATE)
    restating.restate_resent_days(read_table(spark, data_dir, "resent_sales"), folder)
    return with_year_suffix(
        month_store(spark, folder).read().drop("as_of"), START_DATE.year
    )


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store, republish after the June 19, 2020 run overwrites five days, and summarize the published data."""
    folder = new_folder(spark, "publish")
    days = daily.get_lookback_period(ARCHIVE_RUN_DATE)
    store = _store_from_archive(spark, data_dir, folder)
    published_folder = f"{folder}/public"
    monthly.run_month_close(spark, folder, date.min, date.max)
    mirror.publish_store(spark, folder, published_folder)
    daily.store_snapshots(
        daily.select_sales_by_file_year(
            read_table(spark, data_dir, "article_sales"), days
        ),
        store,
        days,
    )
    monthly.run_month_close(spark, folder, days.first, days.last)
    mirror.publish_store(spark, folder, published_folder)
    return with_year_suffix(
        mirror.summarize_published_tables(spark, published_folder), ARCHIVE_YEAR
    )


def snapshots_from_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots from stored daily totals for the five-day lookback period of the April 6, 2020 run."""
    folder = new_folder(spark, "from-totals")
    days = daily.get_lookback_period(DAILY_RUN_DATE)
    load_new_files(read_table(spark, data_dir, "article_sales"), folder)
    return with_year_suffix(
        store_snapshots_from_totals(spark, folder, days).read(), START_DATE.year
    )


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain only the last five days and each month's latest snapshots, and report the outcome per snapshot."""
    return apply_retention_policy(
        _store_from_archive(spark, data_dir, new_folder(spark, "retention")),
        ARCHIVE_RUN_DATE,
    )


def stack_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all archived snapshots into one history table, with a row per year instead of year-suffixed columns."""
    return exports.store_history(
        read_snapshots(spark, data_dir), ARCHIVE_YEAR, new_folder(spark, "history")
    ).read()


def ordered_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every archived snapshot in key order, with row positions."""
    return exports.export_snapshots(
        read_snapshots(spark, data_dir), ARCHIVE_YEAR, new_folder(spark, "export")
    )


def ordered_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every closed month of the archive in key order, with row positions."""
    return exports.export_months(
        _closed_from_archive(spark, data_dir), ARCHIVE_YEAR, new_folder(spark, "export")
    )


def typed_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the year-partitioned typed sales table and return its rows."""
    folder = new_folder(spark, "typed")
    loading.load_typed_sales(read_table(spark, data_dir, "article_sales"), folder)
    return typed_sales_store(spark, folder).read().drop("sale_month")


def sales_compaction(spark: SparkSession, data_dir: str, loads: int = 8) -> DataFrame:
    """Append sales in ``loads`` batches, compact the table, and return row counts, totals and file counts per month."""
    raw = read_table(spark, data_dir, "article_sales")
    folder = new_folder(spark, "compaction")
    table = typed_sales_store(spark, folder)
    min_date, max_date = raw.agg(
        F.min("landed_at").cast("date"), F.max("landed_at").cast("date")
    ).first()
    cutoff_filters = (
        [
            _landed_before(min_date + (max_date - min_date) * i / loads)
            for i in range(1, loads)
        ]
        if min_date
        else []
    )
    for batch_id, (before_start, before_end) in enumerate(
        pairwise([lit(False), *cutoff_filters, lit(True)])
    ):
        table.append(
            prepare_rows_for_load(raw.filter(before_end & ~before_start)),
            batch_id,
            shuffle=False,
        )
    return as_doubles(loading.compact_sales(spark, folder))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines and return the rejected ones with file name, line number and reason."""
    return loading.load_csv_lines(
        read_table(spark, data_dir, "csv_lines"), new_folder(spark, "lines")
    ).read()


def resent_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales, replace the original rows of resent store-days, and return the merged table."""
    sales_table = CorrectedSalesTable(spark, new_folder(spark, "corrected"))
    sales_table.load(read_table(spark, data_dir, "article_sales"))
    sales_table.merge(read_table(spark, data_dir, "resent_sales"))
    return sales_table.read()


def daily_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals incrementally from three batches split by landing time, replaying the second batch."""
    raw = read_table(spark, data_dir, "article_sales")
    folder = new_folder(spark, "daily-totals")
    before_2020 = _landed_before(date(2020, 1, 1))
    before_start = _landed_before(START_DATE)
    between_cutoffs = ~before_2020 & before_start
    for batch_filter in (before_2020, between_cutoffs, between_cutoffs, ~before_start):
        load_new_files(raw.filter(batch_filter), folder)
    return as_doubles(read_current_totals(spark, folder))


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the description history of every store and merchandise code."""
    return store_description_history(
        read_sales(spark, data_dir), new_folder(spark, "descriptions")
    ).read()
