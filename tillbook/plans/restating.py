"""Restate stored snapshots and closed months with late-arriving rows and resent store-days."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, size

from tillbook.functions.amounts import sum_columns
from tillbook.functions.periods import time_literal, to_date
from tillbook.operators.group_numbers import GroupKeyEncoder
from tillbook.operators.joins import prepare_lookup, hint_by_size
from tillbook.operators.spans import explode_spans
from tillbook.operators.sweep import (
    get_required_sales_periods,
    compute_comparison_spans,
)
from tillbook.plans.daily import (
    Snapshot,
    cast_totals_to_decimal,
    get_snapshot_period,
    recompute_snapshots,
)
from tillbook.plans.daily_totals import (
    has_daily_totals,
    load_resends,
    read_daily_totals,
)
from tillbook.plans.monthly import refresh_closed_months
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES, paired_column_names
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import snapshot_store
from tillbook.workspace import materialize

log = logging.getLogger(__name__)


def get_landing_cutoffs(
    store: PublishedTable, default_cutoff: datetime | None = None
) -> dict[Snapshot, datetime]:
    """Return each snapshot's landing-time cutoff, falling back to ``default_cutoff`` where none is recorded."""
    notes = {snapshot: store.note(snapshot) for snapshot in store.partitions()}
    if default_cutoff is None and None in notes.values():
        missing = [snapshot for snapshot, note in notes.items() if note is None]
        raise ValueError(
            f"{len(missing)} snapshots, from {missing[0]} on, have no landing cut-off; state one for them"
        )
    return {
        snapshot: datetime.fromisoformat(note) if note else default_cutoff
        for snapshot, note in notes.items()
    }


def add_late_sales(
    sales: DataFrame,
    folder: str,
    leap_rule: str = "empty",
    default_cutoff: datetime | None = None,
) -> list[Snapshot]:
    """Merge into each stored snapshot the ``sales`` that landed after its cutoff, and return the changed snapshots.

    A trailing refresh misses rows that arrive after its lookback period, and a full recompute rescans two
    years of sales. This aggregates only the late rows and rewrites only the affected snapshots and closed months.

    ``sales`` may include older rows, but must be complete from the earliest cutoff through its latest landing time.
    The cutoffs advance to that time in the same commit as the totals, so no row is double-counted.
    """
    store = snapshot_store(sales.sparkSession, folder)
    cutoffs = get_landing_cutoffs(store, default_cutoff)
    changed = (
        _merge_rows_after_cutoffs(cutoffs, sales, store, leap_rule) if cutoffs else []
    )
    if not changed:
        log.warning(
            "nothing added in %s: the snapshots already hold every offered row of their windows",
            folder,
        )
    refresh_closed_months(sales.sparkSession, folder)
    return changed


def restate_resent_days(
    resends: DataFrame, folder: str, leap_rule: str = "empty"
) -> list[Snapshot]:
    """Replace the original data of resent store-days and return the affected snapshots.

    Requires snapshots built from daily totals. Only the resent stores are re-aggregated from those totals,
    and only for snapshots whose comparison windows contain a resent day. Rerunning leaves the rows unchanged.
    """
    spark = resends.sparkSession
    store = snapshot_store(spark, folder)
    if any(map(store.has_rows, store.partitions())) and not has_daily_totals(
        spark, folder
    ):
        raise ValueError(
            f"the snapshots in {folder} do not come from daily totals, so they cannot be restated"
        )
    store_days = load_resends(resends, folder)
    # Safe to collect: at most one row per calendar day.
    resent_dates = {
        day for (day,) in store_days.select(DATE_COLUMN).distinct().collect()
    }
    affected = [
        (kind, as_of)
        for kind, as_of in store.partitions()
        if any(
            not resent_dates.isdisjoint(window.days())
            for window in to_date(kind, as_of, leap_rule)
        )
    ]
    if affected:
        period = get_snapshot_period(affected)
        resent_stores = prepare_lookup(store_days.select("store_code").distinct())
        totals = read_daily_totals(
            spark, folder, get_required_sales_periods(period)
        ).join(resent_stores, "store_code", "left_semi")
        unaffected_rows = store.read(affected).join(
            resent_stores, "store_code", "left_anti"
        )
        recompute_snapshots(
            totals, store, affected, leap_rule, from_totals=True, kept=unaffected_rows
        )
    refresh_closed_months(spark, folder)
    return affected


def _merge_rows_after_cutoffs(
    cutoffs: Mapping[Snapshot, datetime],
    sales: DataFrame,
    store: PublishedTable,
    leap_rule: str,
) -> list[Snapshot]:
    """Merge late rows where ``wave`` (the number of cutoffs a row missed) exceeds the snapshot's cutoff index."""
    sorted_cutoffs = sorted(set(cutoffs.values()))
    landed_at = col("landed_at")
    num_missed_cutoffs = size(
        F.filter(
            array(*map(time_literal, sorted_cutoffs)), lambda cutoff: cutoff < landed_at
        )
    )
    grouped = sales.filter(landed_at > time_literal(sorted_cutoffs[0])).groupBy(
        DATE_COLUMN, *KEYS, num_missed_cutoffs.alias("wave")
    )
    late_totals = materialize(
        grouped.agg(*sum_columns(MEASURES), F.max(landed_at).alias("landed_at"))
    )
    max_landed_at = late_totals.agg(F.max(landed_at)).first()[0]
    if max_landed_at is None:
        return []

    cutoff_indexes = [
        (*snapshot, sorted_cutoffs.index(cutoff))
        for snapshot, cutoff in cutoffs.items()
    ]
    cutoff_lookup = hint_by_size(
        store.spark.createDataFrame(
            cutoff_indexes, "kind string, as_of date, waves_held int"
        )
    )
    spans = materialize(
        compute_comparison_spans(
            late_totals,
            get_snapshot_period(list(cutoffs)),
            keys=(*KEYS, "wave"),
            leap_rule=leap_rule,
        )
    )
    deltas = (
        explode_spans(spans)
        .join(cutoff_lookup, ["kind", "as_of"])
        .filter("wave > waves_held")
        .select(*store.schema.names)
    )

    changed = store.partitions_of(deltas)
    combined = store.read(changed).withColumns(cast_totals_to_decimal()).union(deltas)
    new_cutoffs = {
        snapshot: max(cutoff, max_landed_at).isoformat()
        for snapshot, cutoff in cutoffs.items()
    }
    encoder = GroupKeyEncoder(combined)
    # Range partitioning co-locates each group's few rows and clusters by snapshot, so the write reuses this shuffle.
    group_keys = ("kind", "as_of", *encoder.keys)
    totals = (
        encoder.encode(combined)
        .repartitionByRange(*group_keys)
        .groupBy(*group_keys)
        .agg(*sum_columns(paired_column_names(MEASURES)))
    )
    with encoder.small_tasks():
        store.replace(encoder.decode(totals), changed, shuffle=False, notes=new_cutoffs)
    return sorted(changed)
