"""Upsert store-day totals from a stream of resends, using merge-on-read.

Each batch appends its per-delivery totals, so a resent day adds one row instead of rewriting its month partition.
Superseded deliveries are filtered out on read and permanently removed when the month's segments are compacted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_start
from tillbook.operators.resends import (
    DELIVERY_KEYS,
    STORE_DAY_KEYS,
    get_latest_delivery,
)
from tillbook.operators.typed import parse_sales
from tillbook.schema import DATE_COLUMN, MEASURES, RAW_SALES_SCHEMA, TOTAL_TYPE, ddl
from tillbook.sources.published import PublishedTable
from tillbook.streaming.feed import Feed

_RESEND_KEYS = ("resent_at", "resent_file")


def store_day_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Open the table of partial totals per store, day and delivery. See ``read_store_days`` for merged totals."""
    schema = (
        f"store_code string, {DATE_COLUMN} date, resent_at timestamp_ntz, resent_file string, row_count bigint, "
        f"{ddl(MEASURES, TOTAL_TYPE)}, sale_month date"
    )
    return PublishedTable(spark, f"{folder}/store_days", schema, ("sale_month",))


def read_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest totals for each store and day, with the resend they came from, if any."""
    return _get_latest_delivery_totals(store_day_store(spark, folder).read()).drop(
        "sale_month"
    )


def load_store_days(raw_df: DataFrame, folder: str) -> None:
    """Overwrite the table with the totals of the initial deliveries, which any resend supersedes."""
    initial_df = _parse_with_row_count(raw_df).withColumns(
        dict.fromkeys(_RESEND_KEYS, lit(None))
    )
    store_day_store(raw_df.sparkSession, folder).replace_all(
        _aggregate_by_delivery(initial_df)
    )


def follow_resends(
    spark: SparkSession, feed: Feed, folder: str, max_pieces: int = 32
) -> StreamingQuery:
    """Upsert the latest delivery for each store day, even if deliveries arrive out of order or span batches.

    More rows of the stored delivery are added to its totals, a newer delivery replaces it, and older ones are ignored.
    A month's smaller segments are compacted once it has more than ``max_pieces`` segments.
    """
    store_day_table = store_day_store(spark, folder)

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        resends_df = _parse_with_row_count(raw_df).withColumnsRenamed(
            dict(zip(DELIVERY_KEYS, _RESEND_KEYS))
        )
        store_day_table.append(_aggregate_by_delivery(resends_df), batch_id)
        store_day_table.compact(_get_latest_delivery_totals, max_pieces)

    return feed.follow(
        spark,
        RAW_SALES_SCHEMA,
        f"{folder}/store_days/progress",
        process_batch,
        [store_day_table],
    )


def _parse_with_row_count(raw_df: DataFrame) -> DataFrame:
    sales_df = parse_sales(raw_df).dropna(subset="store_code")
    return sales_df.withColumns(
        {"row_count": lit(1), "sale_month": month_start(DATE_COLUMN)}
    )


def _get_latest_delivery_totals(rows: DataFrame) -> DataFrame:
    return get_latest_delivery(_aggregate_by_delivery(rows), _RESEND_KEYS)


def _aggregate_by_delivery(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_month", *STORE_DAY_KEYS, *_RESEND_KEYS).agg(
        *sum_columns(("row_count", *MEASURES))
    )
