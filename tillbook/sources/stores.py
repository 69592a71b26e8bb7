"""Table definitions shared by multiple jobs. Each table is stored under the job's output folder."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook.schema import (
    AMOUNT_TYPE,
    ARTICLE_COLUMNS,
    CLOSE_COLUMNS,
    DATE_COLUMN,
    FIELDS,
    KEYS,
    MEASURES,
    TOTAL_TYPE,
    ddl,
    paired_column_names,
)
from tillbook.sources.published import Partition, PublishedTable

_KEYS_DDL = ddl(KEYS, "string")
_DAILY_TOTALS_SCHEMA = f"{DATE_COLUMN} date, {_KEYS_DDL}, row_count bigint, {ddl(MEASURES, TOTAL_TYPE)}, last_landed_at timestamp_ntz, sale_month date"

# Stored columns use the suffixes _cur and _prev instead of a year, because the table spans multiple years.
SNAPSHOT_SCHEMA = f"kind string, as_of date, {_KEYS_DDL}, {ddl(paired_column_names(MEASURES), 'double')}"


def snapshot_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the table of year-over-year snapshots, partitioned by kind and as-of date."""
    # Snapshots are repartitioned by kind and date before the write, so each task writes only a few partitions.
    return PublishedTable(
        spark,
        f"{folder}/snapshots",
        SNAPSHOT_SCHEMA,
        ("kind", "as_of"),
        few_partitions=True,
    )


def month_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the month-end close table, partitioned by month. ``as_of`` is the date of the source snapshot."""
    schema = f"{_KEYS_DDL}, {ddl(CLOSE_COLUMNS, 'double')}, month string, month_name string, as_of date"
    return PublishedTable(spark, f"{folder}/months", schema, ("month",))


def month_partition(day: date) -> Partition:
    """Return the ``month_store`` partition for the given date."""
    return (day.isoformat()[:7],)


def typed_sales_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the typed article sales table, partitioned by sale year and month.

    Sales files arrive by date, so their rows are already clustered by partition.
    """
    schema = (
        f"source_file string, {DATE_COLUMN} date, sale_year int, {_KEYS_DDL}, {ddl(ARTICLE_COLUMNS, 'string')}, "
        f"{ddl(MEASURES, AMOUNT_TYPE)}, bad_measures int, sale_month date"
    )
    return PublishedTable(
        spark,
        f"{folder}/sales",
        schema,
        ("sale_year", "sale_month"),
        few_partitions=True,
    )


def rejected_sales_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the quarantine table of raw rows that fully or partly failed parsing, partitioned by reason."""
    schema = f"source_file string, {ddl(FIELDS, 'string')}, reason string"
    return PublishedTable(
        spark, f"{folder}/rejected_sales", schema, ("reason",), few_partitions=True
    )


def daily_totals_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the table of totals per day and group, which lets comparisons avoid reading article-level rows."""
    return PublishedTable(
        spark, f"{folder}/daily_totals", _DAILY_TOTALS_SCHEMA, ("sale_month",)
    )


def resent_totals_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the table of daily totals for each delivery of a resent store day, with source file and landing time."""
    schema = f"{_DAILY_TOTALS_SCHEMA}, landed_at timestamp_ntz, source_file string"
    return PublishedTable(spark, f"{folder}/resent_totals", schema, ("sale_month",))
