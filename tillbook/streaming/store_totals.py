"""Streaming daily totals per store, with deduplication and late-data handling."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, datediff, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_start
from tillbook.functions.periods import is_in_dates
from tillbook.functions.text import fingerprint
from tillbook.operators.resends import STORE_DAY_KEYS
from tillbook.operators.typed import parse_sale_dates, parse_sales
from tillbook.schema import (
    AMOUNT_TYPE,
    DATE_COLUMN,
    FIELDS,
    HEADLINE_MEASURES,
    RAW_SALES_SCHEMA,
    TOTAL_TYPE,
    ddl,
)
from tillbook.sources.published import Partition, PublishedTable
from tillbook.streaming.feed import Feed
from tillbook.task_sizes import small_tasks
from tillbook.workspace import scratch_table

_TOTALS_SCHEMA = (
    f"store_code string, {DATE_COLUMN} date, row_count bigint, late_rows bigint, "
    f"{ddl(HEADLINE_MEASURES, TOTAL_TYPE)}, sale_month date"
)
_COUNTED_SCHEMA = f"content binary, store_code string, {DATE_COLUMN} date, {ddl(HEADLINE_MEASURES, AMOUNT_TYPE)}, sale_month date"


class StoreTotals:
    """Maintains daily ``totals``, quarantined ``late`` rows, and the fingerprints and amounts of ``counted`` rows.

    A watermark could bound the state of a streaming ``dropDuplicates``, but a single future-dated row
    would advance it past on-time rows. Fingerprints are stored with their sale date instead, and each
    batch reads only the fingerprints for the few dates in its own on-time rows.

    Each batch appends deltas to the totals, so even a row that is a year late causes no partition rewrite.
    """

    def __init__(self, spark: SparkSession, folder: str, max_lag_days: int = 5):
        self.totals = PublishedTable(
            spark, f"{folder}/store_totals", _TOTALS_SCHEMA, ("sale_month",)
        )
        self.late = PublishedTable(spark, f"{folder}/late_sales", RAW_SALES_SCHEMA)
        self.counted = PublishedTable(
            spark,
            f"{folder}/counted",
            _COUNTED_SCHEMA,
            ("sale_month",),
            few_partitions=True,
        )
        self._is_late = (
            datediff(col("landed_at").cast("date"), DATE_COLUMN) > max_lag_days
        )

    def read(self) -> DataFrame:
        """Return one row of totals per store and day."""
        return _aggregate_store_days(self.totals.read()).drop("sale_month")

    def apply(self, raw_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Fingerprints are committed last, so a retry identifies the same new rows."""
        if self.counted.has_batch(batch_id):
            return
        metrics = Observation()
        # The collected set is bounded: at most one value per calendar day.
        on_time_dates = collect_set(when(~col("is_late"), col(DATE_COLUMN)))
        parsed_df = self._typed(raw_df).observe(
            metrics, count("*").alias("row_count"), on_time_dates.alias("days")
        )
        with scratch_table(parsed_df, ["is_late"]) as batch_df, small_tasks(
            raw_df.sparkSession, metrics.get["row_count"]
        ):
            late_df = batch_df.filter("is_late")
            on_time_df = batch_df.filter("NOT is_late").drop("is_late", "as_landed")
            self.late.append(late_df.select("as_landed.*"), batch_id, shuffle=False)
            deduplicated_df = self._not_yet_counted(on_time_df, metrics.get["days"])
            with self.counted.appending(
                _with_sale_month(deduplicated_df), batch_id, shuffle=False
            ) as new_df:
                changes_df = new_df.withColumns(
                    {"row_count": lit(1), "late_rows": lit(0)}
                ).unionByName(
                    late_df.select(
                        *STORE_DAY_KEYS,
                        lit(0).alias("row_count"),
                        lit(1).alias("late_rows"),
                    ),
                    allowMissingColumns=True,
                )
                self.totals.append(
                    _aggregate_store_days(_with_sale_month(changes_df)), batch_id
                )
        self.totals.compact(_aggregate_store_days)
        self.late.compact()
        self.counted.compact()

    def _typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse and select all required columns so the batch is scanned once. Only late rows keep their raw values."""
        raw_record = struct(*self.late.schema.names)
        parsed_df = parse_sales(
            raw_df.withColumns(
                {"content": fingerprint(FIELDS), "as_landed": raw_record}
            )
        )
        late_record = when(self._is_late, col("as_landed")).alias("as_landed")
        return parsed_df.select(
            "content",
            *STORE_DAY_KEYS,
            *HEADLINE_MEASURES,
            late_record,
            self._is_late.alias("is_late"),
        )

    def _not_yet_counted(
        self, on_time_df: DataFrame, sale_dates: Sequence[date]
    ) -> DataFrame:
        """Deduplicate on-time rows within the batch and against earlier batches. ``sale_dates`` lists their dates."""
        counted_df = self.counted.read(_get_month_partitions(sale_dates)).filter(
            is_in_dates(DATE_COLUMN, sale_dates)
        )
        # Cross-batch duplicates can only occur on dates seen in an earlier batch; skip the anti-join for other dates.
        is_seen_date = is_in_dates(
            DATE_COLUMN,
            [
                row[DATE_COLUMN]
                for row in counted_df.select(DATE_COLUMN).distinct().collect()
            ],
        )
        unmatched_df = (
            on_time_df.filter(is_seen_date)
            .distinct()
            .join(counted_df, "content", "left_anti")
        )
        return on_time_df.filter(~is_seen_date).distinct().unionByName(unmatched_df)


def follow_store_totals(
    spark: SparkSession, feed: Feed, folder: str, max_lag_days: int = 5
) -> StreamingQuery:
    """Start a query that maintains deduplicated daily store totals. Late rows are only counted and quarantined."""
    state = StoreTotals(spark, folder, max_lag_days)
    checkpoint_path = f"{folder}/store_totals/progress"
    return feed.follow(
        spark,
        RAW_SALES_SCHEMA,
        checkpoint_path,
        state.apply,
        [state.totals, state.late, state.counted],
    )


def _get_month_partitions(sale_dates: Iterable[date]) -> list[Partition]:
    return sorted({(sale_date.replace(day=1),) for sale_date in sale_dates})


def _with_sale_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sale_month", month_start(DATE_COLUMN))


def _aggregate_store_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sale_month", *STORE_DAY_KEYS).agg(
        *sum_columns(("row_count", "late_rows", *HEADLINE_MEASURES))
    )
