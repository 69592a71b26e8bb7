"""Streaming month-end close: recompute a month whenever a newer month-to-date snapshot arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.periods import is_in_dates
from tillbook.operators.close import get_latest_date_per_month, aggregate_by_month
from tillbook.sources.archive import archive_schema, parse_archived_snapshots
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import month_partition, month_store
from tillbook.streaming.feed import Feed


def follow_snapshots(
    spark: SparkSession, feed: Feed, folder: str, year: int
) -> StreamingQuery:
    """Start a stream that upserts closed months from archive rows comparing ``year`` with the previous year."""
    month_table = month_store(spark, folder)

    def process_batch(archive_df: DataFrame, batch_id: int) -> None:
        upsert_closed_months(
            month_table, parse_archived_snapshots(archive_df, year), batch_id
        )

    return feed.follow(
        spark,
        archive_schema(year),
        f"{folder}/months/progress",
        process_batch,
        [month_table],
    )


def upsert_closed_months(
    month_table: PublishedTable, snapshots_df: DataFrame, batch_id: int
) -> None:
    """Upsert each month's totals from its latest month-to-date snapshot.

    A newer snapshot overwrites its month, more rows of the stored snapshot are added to it, and older ones are ignored.
    Null-propagating sums can be computed incrementally: if a partial sum is null, the total stays null.
    """
    mtd_df = snapshots_df.filter(col("kind") == "mtd")
    incoming_dates = _get_closing_dates(mtd_df)
    stored_dates = _get_closing_dates(
        month_table.read(map(month_partition, incoming_dates))
    )
    latest_dates = [
        as_of
        for month, as_of in incoming_dates.items()
        if as_of >= stored_dates.get(month, as_of)
    ]
    partitions = list(map(month_partition, latest_dates))
    combined_df = month_table.read(partitions).unionByName(
        mtd_df, allowMissingColumns=True
    )
    month_table.replace(
        aggregate_by_month(combined_df.filter(is_in_dates("as_of", latest_dates))),
        partitions,
        batch_id,
    )


def _get_closing_dates(df: DataFrame) -> dict[date, date]:
    return dict(get_latest_date_per_month(df).collect())
