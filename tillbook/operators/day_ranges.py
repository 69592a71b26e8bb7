"""Range-partition sales by date, so that daily aggregation and monthly partitioned writes share one shuffle."""

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    pmod,
    xxhash64,
)

from tillbook.operators.typed import parse_sale_dates
from tillbook.schema import CODES, DATE_COLUMN
from tillbook.task_sizes import ROWS_PER_TASK

RANGE_NO = "range_no"
# Shuffling an aggregated row twice moves about as many bytes as shuffling this many sales rows once.
_SALES_PER_SUM = 3


class DayRangePartitioner:
    """Partitions raw sales into date-ordered ranges sized for one task each. Large days are split by group.

    ``repartitionByRange`` would parse every amount again just to sample range boundaries. Daily row counts avoid
    that and also determine ``crowded``, which is true when daily groups average many rows or a single group may
    exceed the target task size. In either case, sales should be pre-aggregated before the shuffle.
    """

    def __init__(self, raw_sales: DataFrame):
        by_day = raw_sales.select(DATE_COLUMN, xxhash64(*CODES).alias("codes")).groupBy(
            DATE_COLUMN
        )
        counts = by_day.agg(
            count("*").alias("_rows"), approx_count_distinct("codes").alias("_groups")
        )
        # Safe to collect: at most one row per calendar day.
        daily_stats = parse_sale_dates(counts).toArrow().sort_by(DATE_COLUMN)
        row_counts = daily_stats["_rows"].to_numpy()
        group_counts = daily_stats["_groups"].to_numpy()
        self.crowded = bool(
            row_counts.sum() > _SALES_PER_SUM * group_counts.sum()
            or (row_counts - group_counts > ROWS_PER_TASK).any()
        )
        self._days = daily_stats.drop_columns("_groups").append_column(
            "_end", pc.cumulative_sum(daily_stats["_rows"])
        )
        # Limit small inputs to one task per month to avoid writing small files.
        num_months = len(
            {day.replace(day=1) for day in daily_stats[DATE_COLUMN].to_pylist()}
        )
        parallelism = raw_sales.sparkSession.sparkContext.defaultParallelism
        self._count = max(
            math.ceil(row_counts.sum() / ROWS_PER_TASK), min(num_months, parallelism), 1
        )
        self._length = max(math.ceil(row_counts.sum() / self._count), 1)

    def deal(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``RANGE_NO`` to parsed rows and give each range a partition. Equal dates and ``keys`` share a range.

        Any grouping that includes ``RANGE_NO`` needs no further shuffle.
        """
        day_offsets = broadcast(rows.sparkSession.createDataFrame(self._days))
        position = col("_end") - 1 - pmod(xxhash64(*keys), col("_rows"))
        ranged_df = rows.join(day_offsets, DATE_COLUMN, "left").select(
            (position / self._length).cast("int").alias(RANGE_NO), *rows.columns
        )
        return ranged_df.repartitionById(self._count, RANGE_NO)
