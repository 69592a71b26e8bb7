"""Retention policy for the snapshot store, which otherwise grows by two snapshots a day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tillbook.plans.daily import Snapshot, is_in_snapshots, get_lookback_period
from tillbook.sources.published import PublishedTable
from tillbook.workspace import materialize


def find_expired_snapshots(
    snapshots: Iterable[Snapshot], cutoff_date: date
) -> list[Snapshot]:
    """Return snapshots before ``cutoff_date``, except each month's latest of each kind, which the month close needs."""
    sorted_snapshots = sorted(snapshots)
    latest_per_month = set(
        {
            (kind, as_of.replace(day=1)): (kind, as_of)
            for kind, as_of in sorted_snapshots
        }.values()
    )
    return [
        (kind, as_of)
        for kind, as_of in sorted_snapshots
        if as_of < cutoff_date and (kind, as_of) not in latest_per_month
    ]


def drop_expired(
    store: PublishedTable, run_date: date, retention_days: int = 5
) -> list[Snapshot]:
    """Drop expired snapshots from the store and return their partition keys.

    Only files written by this run are deleted. Files from earlier runs are left for the storage administrator
    and listed by ``store.retired_folders()``. Retained snapshots that share files with an expired snapshot
    are rewritten to new files.
    """
    expired = find_expired_snapshots(
        store.partitions(), get_lookback_period(run_date, retention_days).first
    )
    if to_rewrite := store.sharing_files_with(expired):
        store.replace(
            store.read(to_rewrite),
            to_rewrite,
            notes={snapshot: store.note(snapshot) for snapshot in to_rewrite},
        )
    store.drop(expired)
    store.remove_own_unused()
    return expired


def apply_retention_policy(
    store: PublishedTable, run_date: date, retention_days: int = 5
) -> DataFrame:
    """Run ``drop_expired`` and report each snapshot's outcome with its row counts before and after."""
    counts_before = materialize(_count_rows_per_snapshot(store, "rows_before"))
    expired = drop_expired(store, run_date, retention_days)
    cutoff_date = get_lookback_period(run_date, retention_days).first
    outcome = (
        when(is_in_snapshots(expired), "expired")
        .when(col("as_of") >= cutoff_date, "recent")
        .otherwise("month_last")
    )
    counts = counts_before.join(
        _count_rows_per_snapshot(store, "rows_after"), ["kind", "as_of"], "left"
    ).fillna(0)
    return counts.select(
        "kind", "as_of", outcome.alias("outcome"), "rows_before", "rows_after"
    )


def _count_rows_per_snapshot(store: PublishedTable, count_col: str) -> DataFrame:
    return store.read().groupBy("kind", "as_of").agg(count("*").alias(count_col))
