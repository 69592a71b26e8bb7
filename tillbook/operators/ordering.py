"""Distributed ranks and running totals for groups too large for one task.

A plain window function processes each group in a single task. Here, rows are range-partitioned into evenly sized
partitions. Each partition is processed independently, then adjusted by an offset from the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillbook.functions.amounts import zero_if_null, sum_columns
from tillbook.operators.joins import prepare_lookup, null_safe_join
from tillbook.workspace import materialize


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``amounts`` with its sum over the preceding rows in the group.

    ``order`` must have no ties within a group.
    """
    partitioned = _assign_range_partitions(
        df.withColumns(dict(amounts)), group_cols, order
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*sum_columns(amounts))
        .select(
            *group_cols,
            "_slice",
            *[
                F.sum(name).over(preceding_partitions).alias(f"_{name}")
                for name in amounts
            ],
        )
        .dropna(how="all", subset=[f"_{name}" for name in amounts])
    )
    partition_window = Window.partitionBy("_slice", *group_cols).orderBy(*order)
    preceding_rows = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        name: zero_if_null(f"_{name}") + zero_if_null(F.sum(name).over(preceding_rows))
        for name in amounts
    }
    return (
        _join_partition_offsets(partitioned, offsets, group_cols)
        .withColumns(prefix_sums)
        .select(*df.columns, *amounts)
    )


def with_dense_index(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``slot``, the zero-based index of each value among the column's sorted distinct values, nulls last."""
    indices = with_exclusive_prefix_sums(
        df.select(value_col).distinct(),
        [],
        [asc_nulls_last(value_col)],
        {"slot": lit(1)},
    )
    return null_safe_join(df, prepare_lookup(indices), [value_col])


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str,
    descending: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add each row's rank in its group: 1 plus the number of rows that sort strictly before it, with nulls last.

    Tied rows may span multiple partitions. Output partitions follow the sort order.
    Set ``slices``, the partition count, for heavily duplicated rows; otherwise Spark coalesces partitions by byte size.
    """
    order = [
        desc_nulls_last(key) if descending else asc_nulls_last(key)
        for key in order_cols
    ]
    reverse_order = [
        asc_nulls_first(key) if descending else desc_nulls_first(key)
        for key in order_cols
    ]
    partitioned = _assign_range_partitions(df, group_cols, order, slices)
    partition_window = Window.partitionBy("_slice", *group_cols)

    row_counts = partitioned.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_rows")
    )
    boundary_ties = (
        partitioned.withColumn(
            "_from_end", F.rank().over(partition_window.orderBy(*reverse_order))
        )
        .filter("_from_end = 1")
        .groupBy(*group_cols, "_slice", struct(*order_cols).alias("_tie"))
        .agg(count("*").alias("_tied"))
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    running_tie_count = F.sum("_tied").over(
        Window.partitionBy(*group_cols, "_tie").orderBy("_slice")
    )
    offsets = (
        null_safe_join(row_counts, boundary_ties, (*group_cols, "_slice"))
        .select(
            *group_cols,
            lead("_slice").over(offset_window).alias("_slice"),
            F.sum("_rows").over(offset_window).alias("_rows"),
            "_tie",
            running_tie_count.alias("_tied"),
        )
        .dropna(subset="_slice")
    )
    preceding_ties = when(struct(*order_cols).eqNullSafe(col("_tie")), col("_tied"))
    rank = (
        F.rank().over(partition_window.orderBy(*order))
        + zero_if_null("_rows")
        - zero_if_null(preceding_ties)
    )
    return _join_partition_offsets(partitioned, offsets, group_cols).select(
        *df.columns, rank.alias(rank_col)
    )


def _assign_range_partitions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    slices: int | None = None,
) -> DataFrame:
    """Add the range partition ID as ``_slice``. Boundaries are sampled, so the result is materialized before use."""
    # Break ties by input partition ID, which is stable across task retries.
    tagged = df.withColumn("_slice", spark_partition_id())
    range_keys = [*group_cols, *order, "_slice"]
    partitioned = (
        tagged.repartitionByRange(slices, *range_keys)
        if slices
        else tagged.repartitionByRange(*range_keys)
    )
    return materialize(partitioned.withColumn("_slice", spark_partition_id()))


def _join_partition_offsets(
    partitioned: DataFrame, offsets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Broadcast-join the offsets. Only one group can cross a boundary, so there is at most one row per partition."""
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    return null_safe_join(
        repartitioned, broadcast(offsets), (*group_cols, "_slice"), "left"
    )
