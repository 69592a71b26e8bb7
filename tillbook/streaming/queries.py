"""Queries that run the streaming jobs by replaying the input tables in ``data_dir``.

Each table is replayed in three batches, and the job is stopped and restarted between them. Each query writes
to a new folder under ``spark.checkpoint.dir`` and returns the final output stored there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.presentation import as_doubles, with_year_suffix
from tillbook.plans.loading import loaded_per_file
from tillbook.sources.stores import month_store
from tillbook.sources.tables import ARCHIVE_YEAR, read_table
from tillbook.streaming import close, ingest, resends, store_totals, to_date
from tillbook.streaming.replay import (
    StreamingJob,
    batch_by_file,
    batch_by_landing_time,
    replay,
)
from tillbook.workspace import new_folder


def _replay_sales(spark: SparkSession, data_dir: str, job: StreamingJob) -> str:
    raw_df = read_table(spark, data_dir, "article_sales")
    folder = new_folder(spark, "stream")
    replay(raw_df, batch_by_landing_time(raw_df), job, folder)
    return folder


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that the stream loaded and quarantined, per source file."""
    return as_doubles(
        loaded_per_file(spark, _replay_sales(spark, data_dir, ingest.ingest_sales))
    )


def stream_to_date_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date and month-to-date comparison as of the latest ingested sale date."""
    folder = _replay_sales(spark, data_dir, to_date.follow_to_date)
    return as_doubles(to_date.LatestComparison(spark, folder).read())


def stream_daily_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per store, excluding duplicates and rows that arrived more than five days late."""
    folder = _replay_sales(spark, data_dir, store_totals.follow_store_totals)
    return as_doubles(store_totals.StoreTotals(spark, folder).read())


def stream_resent_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per store and day after upserting all resends."""
    resends_df = read_table(spark, data_dir, "resent_sales")
    folder = new_folder(spark, "stream")
    resends.load_store_days(read_table(spark, data_dir, "article_sales"), folder)
    replay(
        resends_df, batch_by_landing_time(resends_df), resends.follow_resends, folder
    )
    return as_doubles(resends.read_store_days(spark, folder).drop("resent_at"))


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed months after replaying all archived snapshots in arbitrary order."""
    archive_df = read_table(spark, data_dir, "snapshot_archive")
    folder = new_folder(spark, "stream")
    replay(
        archive_df,
        batch_by_file("file_name"),
        partial(close.follow_snapshots, year=ARCHIVE_YEAR),
        folder,
    )
    return with_year_suffix(month_store(spark, folder).read(), ARCHIVE_YEAR)
