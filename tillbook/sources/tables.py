"""Input tables for the built-in queries, stored as ``<name>.parquet`` in a single data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.periods import Period
from tillbook.operators.typed import parse_sales
from tillbook.schema import RAW_SALES_SCHEMA
from tillbook.sources.archive import archive_schema, parse_archived_snapshots

# The measure columns of the snapshot_archive table have the year suffixes 20 and 19.
ARCHIVE_YEAR = 2020

SCHEMAS = {
    "article_sales": RAW_SALES_SCHEMA,
    "resent_sales": RAW_SALES_SCHEMA,
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "snapshot_archive": archive_schema(ARCHIVE_YEAR),
    "report_requests": "request_id bigint, store_code string, kind string, from_date date, to_date date",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sales(
    spark: SparkSession, data_dir: str, periods: Iterable[Period] | None = None
) -> DataFrame:
    """Read and parse the article sales, optionally filtered to the given periods."""
    return parse_sales(read_table(spark, data_dir, "article_sales"), periods)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the completed snapshots from the archive."""
    return parse_archived_snapshots(
        read_table(spark, data_dir, "snapshot_archive"), ARCHIVE_YEAR
    )
