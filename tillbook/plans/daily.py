"""The nightly job and its variants, all of which write to the snapshot store."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import period_end
from tillbook.functions.periods import (
    SNAPSHOT_KINDS,
    Comparison,
    Period,
    date_literal,
    days_after,
    in_any_period,
    is_in_dates,
    time_literal,
    to_date,
    until_yesterday,
)
from tillbook.operators.group_numbers import GroupKeyEncoder
from tillbook.operators.presentation import as_doubles
from tillbook.operators.skew import gather
from tillbook.operators.spans import explode_spans
from tillbook.operators.sweep import (
    accumulate_deltas,
    compute_deltas_from_cells,
    bucket_sale_dates,
    get_required_sales_periods,
    to_date_cells,
    compute_to_date_deltas,
)
from tillbook.operators.typed import filter_matching_file_year, parse_sales
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES, paired_column_names
from tillbook.sources.published import PublishedTable
from tillbook.sources.sales_csv import CsvLayout, read_sales_files
from tillbook.sources.stores import snapshot_store
from tillbook.workspace import materialize, scratch_table

Snapshot = tuple[str, date]

# Runs with at least this many dates write files per month instead of per day. A group's totals rarely change from
# day to day, so this uses far less storage. The trade-off is that reading one date scans its whole month.
_LONG_RUN_MIN_DATES = 64


def list_snapshots_in_period(days: Period) -> list[Snapshot]:
    """Return the kind and date of every snapshot in a period."""
    return [(kind, day) for day in days.days() for kind in SNAPSHOT_KINDS]


def is_in_snapshots(snapshots: Sequence[Snapshot]) -> Column:
    """Build a predicate that is true when a row's ``kind`` and ``as_of`` match one of the given snapshots."""
    predicate = lit(False)
    for target_kind in SNAPSHOT_KINDS:
        dates = [as_of for kind, as_of in snapshots if kind == target_kind]
        predicate |= (col("kind") == target_kind) & is_in_dates("as_of", dates)
    return predicate


def get_snapshot_period(snapshots: Sequence[Snapshot]) -> Period:
    """Return the period from the earliest snapshot date to the latest."""
    dates = [as_of for _, as_of in snapshots]
    return Period(min(dates), max(dates))


def landed(sales: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows that landed at or before ``cutoff``, or all rows if it is ``None``."""
    return (
        sales
        if cutoff is None
        else sales.filter(col("landed_at") <= time_literal(cutoff))
    )


def store_snapshots(
    sales: DataFrame,
    store: PublishedTable,
    days: Period,
    leap_rule: str = "empty",
    landed_by: datetime | None = None,
) -> None:
    """Compute and overwrite both snapshot kinds for the given dates, even if the result is empty.

    If ``landed_by`` is set, later rows are excluded and the cutoff is recorded with the snapshots, so that
    ``restating.add_late_sales`` can add exactly the missing rows.
    """
    if not days.is_empty:
        recompute_snapshots(
            landed(sales, landed_by),
            store,
            list_snapshots_in_period(days),
            leap_rule,
            landed_by,
        )


def recompute_snapshots(
    sales: DataFrame,
    store: PublishedTable,
    snapshots: Sequence[Snapshot],
    leap_rule: str = "empty",
    landed_by: datetime | None = None,
    *,
    from_totals: bool = False,
    kept: DataFrame | None = None,
) -> None:
    """Overwrite the given snapshots with totals computed from ``sales`` and record the ``landed_by`` cutoff.

    Set ``from_totals`` when each group has only a few rows per day, to skip the pre-aggregation shuffle.
    ``kept`` holds precomputed rows for other groups, which are written to the same snapshots.
    """
    days = get_snapshot_period(snapshots)
    required_sales = sales.filter(
        in_any_period(col(DATE_COLUMN), get_required_sales_periods(days))
    )
    encoder = GroupKeyEncoder(required_sales)
    keys = encoder.keys
    encoded = encoder.encode(required_sales)
    if len({as_of for _, as_of in snapshots}) <= len(days.months()) < len(days.days()):
        encoded = bucket_sale_dates(encoded, snapshots)
    # Repartition by group before expanding cells into deltas, so each cell is shuffled once rather than once per kind.
    if from_totals:
        cells = to_date_cells(encoded.repartition(*keys), days, keys=keys)
    else:
        cells = to_date_cells(encoded, days, keys=keys).repartition(*keys)
    spans = accumulate_deltas(
        compute_deltas_from_cells(cells, days, keys=keys),
        days,
        keys,
        leap_rule=leap_rule,
    )
    rows = build_snapshot_rows(spans, snapshots, encoder.decode)
    with encoder.small_tasks():
        write_snapshot_rows(
            rows if kept is None else kept.unionByName(rows),
            store,
            snapshots,
            landed_by,
        )


def write_snapshot_rows(
    rows: DataFrame,
    store: PublishedTable,
    snapshots: Sequence[Snapshot],
    landed_by: datetime | None = None,
) -> None:
    """Overwrite the given snapshots with rows from ``build_snapshot_rows`` and record the ``landed_by`` cutoff."""
    cutoff_by_snapshot = dict.fromkeys(snapshots, landed_by and landed_by.isoformat())
    store.replace(
        rows,
        snapshots,
        shuffle=False,
        by_month=_is_long_run(snapshots),
        notes=cutoff_by_snapshot,
    )


def build_snapshot_rows(
    spans: DataFrame,
    snapshots: Sequence[Snapshot],
    decode: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Build the snapshot rows, partitioned for writing. ``decode`` restores the keys after the last shuffle.

    Long runs avoid shuffling their many daily rows by exploding each group's spans in the task that writes them.
    """
    if _is_long_run(snapshots):
        return explode_spans(decode(as_doubles(spans))).filter(
            is_in_snapshots(snapshots)
        )
    return decode(
        explode_spans(as_doubles(spans))
        .filter(is_in_snapshots(snapshots))
        .hint("rebalance", "kind", "as_of")
    )


def import_snapshots(snapshots: DataFrame, store: PublishedTable) -> None:
    """Import externally computed snapshots unchanged, overwriting any with the same kind and date."""
    store.replace(gather(snapshots, store.partition_by), shuffle=False)


def select_sales_by_file_year(raw: DataFrame, days: Period) -> DataFrame:
    """Return the parsed sales needed for the given snapshot dates, taking each year from that year's files only.

    Years are derived from each as-of date rather than the run date, so runs that cross a year boundary are correct.
    """
    return parse_sales(filter_matching_file_year(raw), get_required_sales_periods(days))


def read_sales_for_snapshots(
    spark: SparkSession,
    input_folder: str,
    days: Period,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Read a folder's CSV files and apply ``select_sales_by_file_year``. Only files for the required years are opened."""
    years = range(days.first.year - 1, days.last.year + 1)
    return select_sales_by_file_year(
        read_sales_files(spark, input_folder, years, layout), days
    )


def run_daily(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    start_date: date,
    run_date: date,
    leap_rule: str = "empty",
    layout: CsvLayout = CsvLayout(),
    landed_by: datetime | None = None,
) -> PublishedTable:
    """Read the sales CSV files and write snapshots from ``start_date`` through the day before ``run_date``."""
    store = snapshot_store(spark, output_folder)
    days = until_yesterday(start_date, run_date)
    if not days.is_empty:
        parsed = read_sales_for_snapshots(spark, input_folder, days, layout).select(
            DATE_COLUMN, "landed_at", *KEYS, *MEASURES
        )
        # The sales are read twice, for key encoding and aggregation, so stage them to parse the CSV only once.
        with scratch_table(parsed) as sales:
            store_snapshots(sales, store, days, leap_rule, landed_by)
    return store


def get_lookback_period(run_date: date, count: int = 5) -> Period:
    """Return the ``count`` days before the run date, which are recomputed to pick up late-arriving sales."""
    return until_yesterday(run_date - timedelta(days=count), run_date)


def resume_backfill(
    sales: DataFrame,
    store: PublishedTable,
    days: Period,
    leap_rule: str = "empty",
    landed_by: datetime | None = None,
) -> list[Snapshot]:
    """Backfill the period's missing snapshots and return their kinds and dates.

    Months are published one at a time, so an interrupted backfill keeps its progress.
    """
    sales = landed(sales, landed_by)
    completed = set(store.partitions())
    missing = [
        snapshot
        for snapshot in list_snapshots_in_period(days)
        if snapshot not in completed
    ]
    by_month: dict[date, list[Snapshot]] = {}
    for kind, as_of in missing:
        by_month.setdefault(as_of.replace(day=1), []).append((kind, as_of))
    if len(by_month) > 1:
        required_sales = sales.filter(
            in_any_period(
                col(DATE_COLUMN),
                get_required_sales_periods(get_snapshot_period(missing)),
            )
        )
        sales = materialize(
            required_sales.groupBy(DATE_COLUMN, *KEYS).agg(*sum_columns(MEASURES))
        )
    for batch in by_month.values():
        recompute_snapshots(sales, store, batch, leap_rule, landed_by)
    return missing


def get_last_completed_date(store: PublishedTable) -> date:
    """Return the latest date that has both snapshot kinds."""
    partitions = set(store.partitions())
    completed_dates = [
        day
        for _, day in partitions
        if all((kind, day) in partitions for kind in SNAPSHOT_KINDS)
    ]
    if not completed_dates:
        raise ValueError("no date in the store has both kinds of snapshot")
    return max(completed_dates)


def get_incremental_sales_periods(
    opening_date: date, end_date: date, leap_rule: str = "empty"
) -> Comparison:
    """Return the sale date ranges needed through ``end_date`` that the opening snapshots do not already cover.

    A leap-day snapshot built with the ``empty`` rule has no prior-year totals, so the whole prior-year range is needed.
    """
    covered = to_date("ytd", opening_date, leap_rule)
    required = to_date("ytd", end_date, "clamp")
    return Comparison(
        *(days_after(old.last, new.last) for old, new in zip(covered, required))
    )


def roll_forward(
    sales: DataFrame,
    store: PublishedTable,
    opening_date: date,
    end_date: date,
    leap_rule: str = "empty",
) -> list[Snapshot]:
    """Incrementally build daily snapshots through ``end_date`` from the opening snapshots and newer sales only.

    Late-arriving rows dated on or before the opening date are ignored; use ``store_snapshots`` to include them.
    """
    incremental_periods = get_incremental_sales_periods(
        opening_date, end_date, leap_rule
    )
    days = incremental_periods.cur
    if days.is_empty:
        return []
    deltas = _build_opening_deltas(
        store.read(list_snapshots_in_period(Period(opening_date, opening_date))), days
    )
    for period, is_current in (
        (incremental_periods.cur, 1),
        (incremental_periods.prev, 0),
    ):
        new_deltas = compute_to_date_deltas(
            sales.filter(period.holds(col(DATE_COLUMN))), days
        )
        deltas = deltas.unionByName(
            new_deltas.filter(col("current_cells") == is_current)
        )
    snapshots = list_snapshots_in_period(days)
    write_snapshot_rows(
        build_snapshot_rows(
            accumulate_deltas(deltas, days, leap_rule=leap_rule), snapshots
        ),
        store,
        snapshots,
    )
    return snapshots


def cast_totals_to_decimal() -> dict[str, Column]:
    """Return expressions that cast stored totals to decimal, so incremental runs do not accumulate rounding error."""
    return {
        name: col(name).try_cast("decimal(38,10)")
        for name in paired_column_names(MEASURES)
    }


def compute_control_totals(snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's group count, count of groups with net sales in only one year, and grand totals."""
    has_one_year_only = col("netsales_cur").isNull() != col("netsales_prev").isNull()
    return snapshots.groupBy("kind", "as_of").agg(
        F.count("*").alias("group_count"),
        count_if(has_one_year_only).alias("half_empty_count"),
        *[
            F.round(F.sum(name), 4).alias(name)
            for name in paired_column_names(MEASURES)
        ],
    )


def _is_long_run(snapshots: Sequence[Snapshot]) -> bool:
    return len({as_of for _, as_of in snapshots}) >= _LONG_RUN_MIN_DATES


def _build_opening_deltas(opening_snapshots: DataFrame, days: Period) -> DataFrame:
    """Convert stored totals into deltas that apply until the end of their year or month."""
    kind, as_of = col("kind"), col("as_of")
    period_end_date = coalesce(
        *[when(kind == name, period_end(as_of, name)) for name in SNAPSHOT_KINDS]
    )
    return opening_snapshots.select(
        "kind",
        *KEYS,
        date_literal(days.first).alias("from_day"),
        least(period_end_date, date_literal(days.last)).alias("to_day"),
        coalesce(*paired_column_names(MEASURES, ("cur",)))
        .isNotNull()
        .cast("int")
        .alias("current_cells"),
        *[total.alias(name) for name, total in cast_totals_to_decimal().items()],
    ).filter("from_day <= to_day")
