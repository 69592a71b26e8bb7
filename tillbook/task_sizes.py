"""Temporary Spark config overrides that keep per-task memory constant regardless of input size."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 250_000
# Sales rows expand to about 20x their compressed size when a task sorts or aggregates them.
_BYTES_PER_TASK = 16 << 20
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_OPEN_FILES_PER_TASK = 40


def small_tasks(
    spark: SparkSession, row_count: int = 0, width_reduction: int = 1
) -> AbstractContextManager[None]:
    """Temporarily cap input and shuffle partition sizes to avoid spills, with enough partitions for ``row_count`` rows.

    Smaller sizes and higher partition counts already set on the session are preserved. If rows were narrowed by a
    factor of ``width_reduction``, shuffle partitions shrink by the same factor so rows per task do not increase.
    """
    overrides = {}
    for key, divisor in (
        (_MAX_PARTITION_BYTES_SETTING, 1),
        (_ADVISORY_PARTITION_SIZE_SETTING, width_reduction),
    ):
        current_size = spark.conf.get(key, None)
        target_bytes = (
            min(math.ceil(_parse_byte_size(current_size) / divisor), _BYTES_PER_TASK)
            if current_size
            else _BYTES_PER_TASK
        )
        if not current_size or target_bytes < _parse_byte_size(current_size):
            overrides[key] = target_bytes
    num_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if row_count // ROWS_PER_TASK > int(num_partitions):
        overrides[_INITIAL_PARTITIONS_SETTING] = row_count // ROWS_PER_TASK
    return _override_settings(spark, overrides)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task keep one file open per output partition, falling back to a sort if it exceeds the writer limit."""
    return _override_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES_PER_TASK}
    )


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, int]
) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
