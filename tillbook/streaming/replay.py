"""Replay a stored table through a streaming job, for example to backfill its state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, width_bucket, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillbook.streaming.feed import Feed
from tillbook.task_sizes import small_tasks, use_concurrent_writers
from tillbook.workspace import scratch_folder

StreamingJob = Callable[[SparkSession, Feed, str], StreamingQuery]

# Write a few files per core so that batches are read in parallel, with a minimum row count to avoid small files.
_FILES_PER_CORE = 3
_MIN_ROWS_PER_FILE = 10_000


def batch_by_landing_time(df: DataFrame, num_batches: int = 3) -> Column:
    """Assign batch numbers by splitting the ``landed_at`` date range into equal-width buckets."""
    day = unix_date(col("landed_at").cast("date"))
    min_day, max_day = df.agg(F.min(day), F.max(day)).first()
    return width_bucket(day, lit(min_day or 0), lit((max_day or 0) + 1), num_batches)


def batch_by_file(file_name_column: str, num_batches: int = 3) -> Column:
    """Assign batch numbers by hashing the file name, for rows without a landing time."""
    return pmod(xxhash64(file_name_column), lit(num_batches))


def replay(df: DataFrame, batch_column: Column, job: StreamingJob, folder: str) -> None:
    """Replay ``df`` through ``job`` in ``batch_column`` order, restarting the job for each batch."""
    spark = df.sparkSession
    num_files = _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    rows_per_file = max(df.count() // num_files, _MIN_ROWS_PER_FILE)
    writer = df.withColumn("shipment", batch_column).write.options(
        maxRecordsPerFile=rows_per_file, compression="zstd"
    )
    with scratch_folder(spark, "replay") as staging, small_tasks(spark):
        with use_concurrent_writers(spark):
            writer.partitionBy("shipment").parquet(f"{staging.path}/waiting")
        staging.make_folder("landed")
        for batch_number in sorted(
            int(name.rpartition("=")[2]) for name in staging.names("waiting/shipment=*")
        ):
            staging.rename(f"waiting/shipment={batch_number}", f"landed/{batch_number}")
            job(spark, Feed(f"{staging.path}/landed"), folder).awaitTermination()
