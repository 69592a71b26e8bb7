"""Mirror snapshots and closed months to stable paths for consumers that do not read the store's manifests::

    snapshots/kind=ytd/as_of=2020-03-10/part-*.parquet
    months/month=2020-03/part-*.parquet

A changed partition is staged next to the published folder, then swapped in by a directory rename. The old version
is kept as a backup. Readers see the old rows, the new rows or briefly none, but never a mix of versions.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, regexp_extract

from tillbook.functions.amounts import sum_columns
from tillbook.schema import CLOSE_COLUMNS
from tillbook.sources.folder import Folder, escape_glob
from tillbook.sources.published import Partition, PublishedTable
from tillbook.sources.stores import month_store, snapshot_store

# The name of an empty marker file, ignored by readers, records each published partition's source version.
_COPY_MARKER_PREFIX = "_copy-of-"


def publish_store(
    spark: SparkSession, store_folder: str, published_folder: str
) -> list[str]:
    """Sync the published folder with the store and return the relative paths of the changed partitions.

    Up-to-date partitions are skipped, so rerunning an interrupted sync does only the remaining work.
    Replaced and expired partitions are kept in ``<published_folder>.aside`` for the storage administrator.
    """
    parent, _, name = Folder(spark, published_folder).path.rpartition("/")
    root = Folder(spark, f"{parent}/")
    work_dir = f"{name}.aside/{uuid.uuid4()}"
    tables = {
        "snapshots": snapshot_store(spark, store_folder),
        "months": month_store(spark, store_folder),
    }
    return [
        f"{table_name}/{subdir}"
        for table_name, table in tables.items()
        for subdir in _sync_table(
            table, root, f"{name}/{table_name}", f"{work_dir}/{table_name}"
        )
    ]


def summarize_published_tables(spark: SparkSession, published_folder: str) -> DataFrame:
    """Return row counts and totals for each non-empty published partition, read as an external consumer would."""

    def summarize_table(table_name: str, kind_expr: str, period_col: str) -> DataFrame:
        df = spark.read.parquet(f"{escape_glob(published_folder)}/{table_name}")
        location = regexp_extract(
            "_metadata.file_path", rf".*/({table_name}/.+)/[^/]+\z", 1
        )
        group_cols = (
            expr(kind_expr).alias("kind"),
            col(period_col).cast("string").alias("period"),
            location.alias("location"),
        )
        return df.groupBy(*group_cols).agg(
            count("*").alias("row_count"), *sum_columns(CLOSE_COLUMNS)
        )

    return summarize_table("snapshots", "kind", "as_of").union(
        summarize_table("months", "'month'", "month")
    )


def _sync_table(
    table: PublishedTable, root: Folder, target_dir: str, work_dir: str
) -> list[str]:
    markers = root.names(
        f"{escape_glob(target_dir)}{'/*=*' * len(table.partition_by)}/{_COPY_MARKER_PREFIX}*"
    )
    published = dict(
        marker.removeprefix(f"{target_dir}/").split(f"/{_COPY_MARKER_PREFIX}")
        for marker in markers
    )
    current = {
        table.subfolder(partition): partition for partition in table.partitions()
    }
    changed = {
        subdir: partition
        for subdir, partition in current.items()
        if published.get(subdir) != table.version(partition)
    }
    _write_copies(table, list(changed.values()), root, f"{work_dir}/new")

    affected_subdirs = sorted(changed.keys() | (published.keys() - current.keys()))
    for subdir in affected_subdirs:
        if subdir in published:
            root.rename(f"{target_dir}/{subdir}", f"{work_dir}/replaced/{subdir}")
        if subdir in changed:
            root.create_text(
                f"{work_dir}/new/{subdir}/{_COPY_MARKER_PREFIX}{table.version(changed[subdir])}",
                "",
            )
            root.rename(f"{work_dir}/new/{subdir}", f"{target_dir}/{subdir}")
    return affected_subdirs


def _write_copies(
    table: PublishedTable,
    partitions: Sequence[Partition],
    root: Folder,
    staging_dir: str,
) -> None:
    """Copy partitions to ``staging_dir``. Empty partitions get a zero-row file so readers can still infer the schema."""
    non_empty = [partition for partition in partitions if table.has_rows(partition)]
    if non_empty:
        table.read(non_empty).write.partitionBy(*table.partition_by).parquet(
            f"{root.path}/{staging_dir}"
        )
    for partition in set(partitions) - set(non_empty):
        table.read([]).drop(*table.partition_by).write.parquet(
            f"{root.path}/{staging_dir}/{table.subfolder(partition)}"
        )
