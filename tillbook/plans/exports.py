"""Exports of snapshots and closed months for downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from tillbook.operators.ordering import with_rank
from tillbook.operators.presentation import with_year_suffix
from tillbook.operators.skew import gather
from tillbook.schema import CLOSE_COLUMNS, KEYS, MEASURES, ddl, paired_column_names
from tillbook.sources.folder import escape_glob
from tillbook.sources.published import PublishedTable

_HISTORY_SCHEMA = (
    f"file_name string, kind string, as_of date, {ddl(KEYS, 'string')}, "
    f"sale_year int, {ddl(MEASURES, 'double')}"
)


def export_snapshots(snapshots: DataFrame, year: int, path: str) -> DataFrame:
    """Export one year's snapshots in key order, with each current-year column before its prior-year column."""
    return export_in_key_order(
        snapshots, ("kind", "as_of"), paired_column_names(MEASURES), year, path
    )


def export_months(months: DataFrame, year: int, path: str) -> DataFrame:
    """Export one year's closed months in key order, with each prior-year column before its current-year column."""
    return export_in_key_order(
        months, ("month",), (*CLOSE_COLUMNS, "month_name"), year, path
    )


def export_in_key_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str],
    year: int,
    path: str,
) -> DataFrame:
    """Write plain Parquet to a new folder, partitioned by ``partition_cols``, and return the written data.

    Reading a partition's files in file name order yields its rows sorted by key, nulls last.
    """
    num_slices = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    ranked = with_rank(
        df.select(*partition_cols, *KEYS, *value_cols),
        partition_cols,
        KEYS,
        "row_position",
        slices=num_slices,
    )
    output_df = with_year_suffix(
        ranked.select(*partition_cols, "row_position", *KEYS, *value_cols), year
    )
    output_df.sortWithinPartitions(*partition_cols, "row_position").write.partitionBy(
        *partition_cols
    ).parquet(path)
    return (
        df.sparkSession.read.schema(output_df.schema)
        .parquet(escape_glob(path))
        .select(*output_df.columns)
    )


def unpivot_years(snapshots: DataFrame, year: int) -> DataFrame:
    """Unpivot into separate rows for ``year`` and the prior year, dropping rows whose measures are all null."""
    year_structs = [
        struct(
            lit(sale_year).alias("sale_year"),
            *[col(f"{name}_{side}").alias(name) for name in MEASURES],
        )
        for side, sale_year in (("cur", year), ("prev", year - 1))
    ]
    unpivoted = snapshots.select("*", inline(array(*year_structs))).drop(
        *paired_column_names(MEASURES)
    )
    return unpivoted.filter(coalesce(*MEASURES).isNotNull())


def store_history(snapshots: DataFrame, year: int, folder: str) -> PublishedTable:
    """Write an archive's snapshots to a single history table with a year-independent schema."""
    table = PublishedTable(
        snapshots.sparkSession, f"{folder}/history", _HISTORY_SCHEMA, ("kind", "as_of")
    )
    table.replace(
        unpivot_years(gather(snapshots, table.partition_by), year), shuffle=False
    )
    return table
