"""Streaming year-to-date and month-to-date comparison as of the latest sale date."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_start
from tillbook.functions.periods import (
    SNAPSHOT_KINDS,
    Period,
    date_literal,
    days_after,
    in_any_period,
    to_date,
)
from tillbook.operators.compare import split_by_side
from tillbook.operators.group_numbers import GroupKeyEncoder
from tillbook.operators.typed import parse_sales
from tillbook.schema import (
    DATE_COLUMN,
    KEYS,
    MEASURES,
    RAW_SALES_SCHEMA,
    TOTAL_TYPE,
    ddl,
    paired_column_names,
)
from tillbook.sources.published import PublishedTable
from tillbook.streaming.feed import Feed
from tillbook.workspace import scratch_table

# The sale date range of each of the four windows, keyed by (kind, side).
Windows = Mapping[tuple[str, str], Period]

_KEYS = ddl(KEYS, "string")
_AMOUNTS = ddl(MEASURES, TOTAL_TYPE)


class LatestComparison:
    """Maintains totals for the four windows and the daily totals used to extend them.

    Each batch updates the stored windows incrementally. Stored daily totals are read only when the as-of date
    advances, and only for dates the windows did not already cover. Daily totals are appended, never rewritten
    for a late row, so the cost of a batch does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, folder: str, leap_rule: str = "empty"):
        window_schema = f"kind string, side string, as_of date, {_KEYS}, {_AMOUNTS}"
        daily_schema = f"{DATE_COLUMN} date, {_KEYS}, {_AMOUNTS}, sale_month date"
        self.windows = PublishedTable(
            spark, f"{folder}/to_date/windows", window_schema, ("as_of",)
        )
        self.days = PublishedTable(
            spark, f"{folder}/to_date/days", daily_schema, ("sale_month",)
        )
        self._leap_rule = leap_rule

    def read(self) -> DataFrame:
        """Return one row per kind and group, with current-year and prior-year totals."""
        sides_df = self.windows.read().select(
            "kind", "as_of", *KEYS, *split_by_side(MEASURES)
        )
        return sides_df.groupBy("kind", "as_of", *KEYS).agg(
            *sum_columns(paired_column_names(MEASURES))
        )

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Daily totals are committed last, so a retry does not double-count them."""
        if self.days.has_batch(batch_id):
            return
        encoder = GroupKeyEncoder(raw_df)
        daily_df = _aggregate_by_day(
            parse_sales(encoder.encode(raw_df)), encoder.keys
        ).hint("rebalance", "sale_month")
        with encoder.small_tasks(), scratch_table(daily_df) as batch_df:
            max_sale_date = batch_df.agg(F.max(DATE_COLUMN)).first()[0]
            if max_sale_date is not None:
                self.windows.replace_all(
                    self._extended(batch_df, encoder, max_sale_date),
                    batch_id,
                    shuffle=False,
                )
                self.days.append(encoder.decode(batch_df), batch_id, shuffle=False)
                self.days.compact(_aggregate_by_day)

    def _extended(
        self, batch_df: DataFrame, encoder: GroupKeyEncoder, max_sale_date: date
    ) -> DataFrame:
        stored_dates = [as_of for (as_of,) in self.windows.partitions()]
        as_of = max([max_sale_date, *stored_dates])
        old = self._windows_of(*stored_dates) if stored_dates else {}
        new = self._windows_of(as_of)
        # Reuse a window's stored totals if its start date is unchanged and it has not shrunk.
        reusable_keys = [
            key
            for key in old
            if old[key].first == new[key].first and old[key].last <= new[key].last
        ]
        periods_to_read = {
            **new,
            **{key: days_after(old[key].last, new[key].last) for key in reusable_keys},
        }

        reused_df = self.windows.read().filter(
            concat_ws(" ", "kind", "side").isin(list(map(" ".join, reusable_keys)))
        )
        history_df = self.days.read(
            (month,) for period in periods_to_read.values() for month in period.months()
        )
        changes_df = (
            _assign_to_windows(batch_df, new, encoder.keys)
            .groupBy("kind", "side", *encoder.keys)
            .agg(*sum_columns(MEASURES))
        )
        combined_df = (
            encoder.decode(changes_df)
            .unionByName(reused_df.drop("as_of"))
            .unionByName(_assign_to_windows(history_df, periods_to_read))
        )
        return (
            combined_df.groupBy("kind", "side", *KEYS)
            .agg(*sum_columns(MEASURES))
            .withColumn("as_of", date_literal(as_of))
        )

    def _windows_of(self, as_of: date) -> Windows:
        comparisons = {
            kind: to_date(kind, as_of, self._leap_rule) for kind in SNAPSHOT_KINDS
        }
        return {
            (kind, side): period
            for kind, pair in comparisons.items()
            for side, period in pair.sides().items()
        }


def follow_to_date(
    spark: SparkSession, feed: Feed, folder: str, leap_rule: str = "empty"
) -> StreamingQuery:
    """Start a query that updates the stored comparison after each micro-batch. Late rows are never dropped."""
    state = LatestComparison(spark, folder, leap_rule)
    return feed.follow(
        spark,
        RAW_SALES_SCHEMA,
        f"{folder}/to_date/progress",
        state.apply,
        [state.windows, state.days],
    )


def _aggregate_by_day(sales: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return (
        sales.groupBy(DATE_COLUMN, *keys)
        .agg(*sum_columns(MEASURES))
        .withColumn("sale_month", month_start(DATE_COLUMN))
    )


def _assign_to_windows(
    daily_df: DataFrame, windows: Windows, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Explode daily totals into one row per window containing the date, labeled with its ``kind`` and ``side``."""
    sale_date = col(DATE_COLUMN)
    window_structs = [
        struct(
            lit(kind).alias("kind"),
            lit(side).alias("side"),
            period.holds(sale_date).alias("inside"),
        )
        for (kind, side), period in windows.items()
    ]
    exploded_df = daily_df.filter(in_any_period(sale_date, windows.values())).select(
        inline(array(*window_structs)), *keys, *MEASURES
    )
    return exploded_df.filter("inside").drop("inside")
