"""Scratch data and checkpoints, written to shared storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folder import Folder, escape_glob
from tillbook.task_sizes import use_concurrent_writers

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillbook-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[Folder]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    scratch = Folder(spark, new_folder(spark, purpose))
    scratch.make_folder()
    try:
        yield scratch
    finally:
        scratch.remove()


@contextmanager
def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Write ``rows`` to temporary Parquet files and yield a DataFrame that is valid only inside the ``with`` block.

    Use for results about as large as the input: compressed Parquet needs a fraction of the storage of ``materialize``.
    ``partition_by`` should name low-cardinality columns; filters on them then benefit from partition pruning.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, "rows") as scratch:
        with use_concurrent_writers(spark) if partition_by else nullcontext():
            rows.write.option("compression", "zstd").partitionBy(*partition_by).parquet(
                f"{scratch.path}/rows"
            )
        yield spark.read.schema(rows.schema).parquet(
            escape_glob(f"{scratch.path}/rows")
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder.

    Use for results that are reused, or whose lineage would otherwise grow in a loop.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
