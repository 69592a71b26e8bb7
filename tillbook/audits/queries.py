"""Audit queries over the input tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.audits import files, hierarchy, rows, snapshots, store_days
from tillbook.functions.periods import Period
from tillbook.operators.presentation import as_doubles
from tillbook.sources.tables import read_sales, read_snapshots, read_table

ARCHIVE_DAYS = Period(date(2020, 1, 1), date(2020, 6, 18))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each source file's name, header and per-line field counts before loading."""
    return files.audit_headers(read_table(spark, data_dir, "csv_lines"))


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that would be null after parsing, per file and column."""
    return files.count_rejects(read_table(spark, data_dir, "article_sales"))


def file_year_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales missed when files are selected by the year in their names."""
    return as_doubles(files.find_misfiled_sales(read_sales(spark, data_dir)))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate rows inflate each store's monthly sales."""
    return as_doubles(
        rows.audit_duplicate_rows(read_table(spark, data_dir, "article_sales"))
    )


def measure_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sales equal net sales plus VAT and profit equals net sales minus cost in each row."""
    return as_doubles(rows.audit_measure_balance(read_sales(spark, data_dir)))


def late_arrival_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows changed each store's monthly total after month end."""
    return as_doubles(rows.audit_late_arrivals(read_sales(spark, data_dir)))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles and merchandise codes with multiple parents."""
    return hierarchy.find_parent_conflicts(read_sales(spark, data_dir))


def store_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a store delivered no data."""
    return store_days.find_delivery_gaps(read_sales(spark, data_dir))


def daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales totals that are outliers for their store and weekday."""
    return as_doubles(store_days.find_outlier_days(read_sales(spark, data_dir)))


def snapshot_calendar(
    spark: SparkSession, data_dir: str, days: Period = ARCHIVE_DAYS
) -> DataFrame:
    """Report available and missing daily snapshots and flag each month's closing snapshot."""
    return snapshots.audit_snapshot_availability(read_snapshots(spark, data_dir), days)


def snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose year-to-date and month-to-date snapshots do not reconcile."""
    return snapshots.reconcile_snapshots(read_snapshots(spark, data_dir))


def snapshot_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between consecutive snapshots as a change feed."""
    return snapshots.diff_snapshots(read_snapshots(spark, data_dir))
