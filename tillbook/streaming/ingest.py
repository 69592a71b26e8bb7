"""Streaming ingestion of sales into the typed sales table or the daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans.daily_totals import load_new_files
from tillbook.plans.loading import append_sales
from tillbook.schema import RAW_SALES_SCHEMA
from tillbook.sources.stores import rejected_sales_store, typed_sales_store
from tillbook.streaming.feed import Feed, SalesFileFeed


def ingest_sales(spark: SparkSession, feed: Feed, folder: str) -> StreamingQuery:
    """Append incoming rows to the typed sales and quarantine tables with exactly-once semantics."""
    sales_table = typed_sales_store(spark, folder)
    rejects_table = rejected_sales_store(spark, folder)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        append_sales(raw_df, sales_table, rejects_table, batch_id)

    return feed.follow(
        spark,
        RAW_SALES_SCHEMA,
        f"{folder}/sales/progress",
        process_batch,
        [sales_table, rejects_table],
    )


def follow_daily_totals(
    spark: SparkSession, feed: SalesFileFeed, folder: str
) -> StreamingQuery:
    """Add incoming files to the daily totals. Files ingested by an earlier run are not read again."""

    def process_batch(raw_df: DataFrame, _batch_id: int) -> None:
        load_new_files(raw_df, folder)

    return feed.follow(
        spark, RAW_SALES_SCHEMA, f"{folder}/daily_totals/progress", process_batch, []
    )
