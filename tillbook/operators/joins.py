"""Helpers for null-safe joins and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    octet_length,
    struct,
)

from tillbook.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.tillbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null join keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how.startswith(("full", "outer", "right")):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` for a join on ``keys`` to a potentially skewed DataFrame.

    A join normally reuses an aggregation's partitioning, which stops adaptive query execution (AQE) from splitting
    a hot key. Emitting the keys as aggregates forces the join to reshuffle, so skewed partitions can be split.
    """
    grouped = df.groupBy(*[col(key).alias(f"_group_{key}") for key in keys])
    return grouped.agg(*[first(key).alias(key) for key in keys], *aggregates).drop(
        *[f"_group_{key}" for key in keys]
    )


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and choose the join strategy from its measured size."""
    return hint_by_size(materialize(lookup))


def hint_by_size(materialized_df: DataFrame) -> DataFrame:
    """Add a size-based join hint to a materialized DataFrame that will join a larger, potentially skewed side.

    A small DataFrame is broadcast to avoid shuffling the large side. Otherwise, use a sort-merge join
    between two plain shuffles, which lets AQE split a hot key across tasks;
    it cannot do so when one side ends in an aggregation.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is within the broadcast limit."""
    limit = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        materialized_df.columns
    )
    return (materialized_df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit
