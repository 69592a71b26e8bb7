"""Skew-aware repartitioning for writes, splitting hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from tillbook.operators.joins import prepare_lookup

# Maximum rows per write task, as a fraction of the average rows per read task.
_TASK_SIZE_FRACTION = 1 / 3


def is_poorly_clustered(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether an unshuffled write partitioned by ``keys`` creates over twice the maximum file count of sorted input."""
    output_files = rows.select(
        xxhash64(*keys).alias("label"), spark_partition_id().alias("task")
    ).distinct()
    num_files, num_keys, num_partitions = output_files.agg(
        count("*"), count_distinct("label"), count_distinct("task")
    ).first()
    return num_files > 2 * (num_keys + num_partitions)


def gather(
    rows: DataFrame, keys: Sequence[str], min_hot_rows: int = 50_000
) -> DataFrame:
    """Repartition stored rows by ``keys``, splitting each hot key across tasks in proportion to its row count.

    A rebalance alone splits by compressed size, so it misses skew caused by many identical rows. Rows are
    therefore counted first, in a pass that reads only the key columns.
    """
    num_partitions = rows.rdd.getNumPartitions()
    hashed = rows.withColumn("_label", xxhash64(*keys))
    key_counts = hashed.groupBy("_label").count()
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("count"), F.max("count")).first()
        if num_partitions > 1
        else (None, None)
    )
    rows_per_task = max(
        (total_rows or 0) / max(num_partitions, 1) * _TASK_SIZE_FRACTION, min_hot_rows
    )
    if (max_key_rows or 0) <= rows_per_task:
        return rows.hint("rebalance", *keys)

    # The lookup stays small: there are at most three hot keys for each input partition.
    hot_keys = key_counts.filter(col("count") > rows_per_task).select(
        "_label", ceil(col("count") / rows_per_task).alias("_tasks")
    )
    hot_keys = prepare_lookup(
        hot_keys.withColumn(
            "_last_task", F.sum("_tasks").over(Window.orderBy("_label")) - 1
        )
    )
    partition_id = (col("_last_task") - col("_reader") % col("_tasks")).cast("int")
    skewed_rows = hashed.withColumn("_reader", spark_partition_id()).join(
        hot_keys, "_label"
    )
    skewed_rows = skewed_rows.repartitionById(
        hot_keys.agg(F.sum("_tasks")).first()[0], partition_id
    )
    non_skewed_rows = hashed.join(hot_keys, "_label", "left_anti").hint(
        "rebalance", *keys
    )
    return non_skewed_rows.select(*rows.columns).union(
        skewed_rows.select(*rows.columns)
    )
