"""Daily totals per group, maintained incrementally from newly landed files.

Any comparison can use these totals instead of the article-level rows. Loads only append, so a late-arriving row
adds one row instead of rewriting its month. A month is compacted once it has accumulated many appends.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_start
from tillbook.functions.periods import Period
from tillbook.operators.day_ranges import RANGE_NO, DayRangePartitioner
from tillbook.operators.group_numbers import GroupKeyEncoder
from tillbook.operators.joins import prepare_lookup, hint_by_size
from tillbook.operators.resends import (
    DELIVERY_KEYS,
    STORE_DAY_KEYS,
    get_latest_delivery,
)
from tillbook.operators.sweep import get_required_sales_periods
from tillbook.operators.typed import parse_sales
from tillbook.plans.daily import list_snapshots_in_period, recompute_snapshots
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import (
    daily_totals_store,
    resent_totals_store,
    snapshot_store,
)
from tillbook.task_sizes import ROWS_PER_TASK
from tillbook.workspace import materialize

# A sales file may be a directory of part files, which land and are loaded individually.
_LOADED_FILE_KEYS = (*DELIVERY_KEYS, "part")


def load_new_files(raw: DataFrame, folder: str) -> bool:
    """Load the files in ``raw`` that have not been loaded yet and return whether there were any.

    Late-arriving rows are added to their sale date's totals, however old. A file is identified by its name, landing
    time and optional ``part``, and must be passed in full. It is recorded in the load log first, but the entry only
    takes effect once the totals are committed with the same load number, so a run that fails in between loads nothing.
    """
    spark = raw.sparkSession
    totals_table = daily_totals_store(spark, folder)
    raw = raw if "part" in raw.columns else raw.withColumn("part", lit(""))
    incoming_files = raw.select(*_LOADED_FILE_KEYS).distinct()
    new_files = materialize(
        incoming_files.join(
            loaded_files(spark, folder), list(_LOADED_FILE_KEYS), "left_anti"
        )
    )
    if new_files.isEmpty():
        return False
    load_no = totals_table.last_batch + 1
    _loaded_files_store(spark, folder).replace(
        new_files.withColumn("load_no", lit(load_no)), shuffle=False
    )
    new_rows = raw.join(hint_by_size(new_files), list(_LOADED_FILE_KEYS), "left_semi")
    encoder = GroupKeyEncoder(new_rows)
    # Totals for the same merchandise share most strings and many amounts, so sorting them together improves compression.
    new_totals = encoder.with_texts(
        _aggregate_for_write(new_rows, encoder)
    ).sortWithinPartitions("sale_month", *encoder.keys)
    with encoder.small_tasks():
        totals_table.append(new_totals, load_no, shuffle=False)
    totals_table.compact(_aggregate_daily_totals)
    return True


def load_resends(resends: DataFrame, folder: str) -> DataFrame:
    """Append the totals of new deliveries and return all store days in the input.

    Each delivery must be passed in full. Rows with a missing store code or an invalid date are dropped.
    """
    table = resent_totals_store(resends.sparkSession, folder)
    join_keys = [*STORE_DAY_KEYS, *DELIVERY_KEYS]
    incoming = materialize(
        _aggregate_daily_totals(
            _parse_with_row_count(resends.dropna(subset="store_code")),
            (*KEYS, *DELIVERY_KEYS),
        )
    )
    existing_deliveries = prepare_lookup(
        table.read(table.partitions_of(incoming)).select(*join_keys).distinct()
    )
    table.append(incoming.join(existing_deliveries, join_keys, "left_anti"))
    table.compact()
    return incoming.select(*STORE_DAY_KEYS).distinct()


def has_daily_totals(spark: SparkSession, folder: str) -> bool:
    """Check whether any original or resent delivery has been loaded."""
    return any(
        store(spark, folder).partitions()
        for store in (daily_totals_store, resent_totals_store)
    )


def loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files included in the totals, each with its load number."""
    committed_loads = range(daily_totals_store(spark, folder).last_batch + 1)
    return (
        _loaded_files_store(spark, folder)
        .read((load_no,) for load_no in committed_loads)
        .fillna("", "part")
    )


def read_daily_totals(
    spark: SparkSession, folder: str, within: Iterable[Period] | None = None
) -> DataFrame:
    """Read the totals for the months overlapping ``within`` (all by default), applying each store day's latest resend.

    A date and group may have several rows that must be summed. Use ``read_current_totals`` to get a single row.
    """
    months = (
        None
        if within is None
        else [(month,) for period in within for month in period.months()]
    )
    original_totals = daily_totals_store(spark, folder).read(months)
    resent_table = resent_totals_store(spark, folder)
    if not resent_table.partitions():
        return original_totals
    join_keys = [*STORE_DAY_KEYS, *DELIVERY_KEYS]
    latest_deliveries = prepare_lookup(
        get_latest_delivery(resent_table.read(months).select(*join_keys).distinct())
    )
    resent_totals = (
        resent_table.read(months)
        .join(latest_deliveries, join_keys, "left_semi")
        .drop(*DELIVERY_KEYS)
    )
    return original_totals.join(
        latest_deliveries, list(STORE_DAY_KEYS), "left_anti"
    ).unionByName(resent_totals)


def read_current_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals aggregated to one row per date and group."""
    stored_totals = read_daily_totals(spark, folder)
    encoder = GroupKeyEncoder(stored_totals)
    num_partitions = max(
        encoder.row_count // ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    # Each append has at most one row per date and group, so partial aggregation before the shuffle would only waste memory.
    repartitioned = encoder.encode(stored_totals).repartition(
        num_partitions, DATE_COLUMN, *encoder.keys
    )
    return (
        encoder.decode(_aggregate_daily_totals(repartitioned, encoder.keys))
        .select(*stored_totals.columns)
        .drop("sale_month")
    )


def store_snapshots_from_totals(
    spark: SparkSession, folder: str, days: Period, leap_rule: str = "empty"
) -> PublishedTable:
    """Write snapshots for ``days`` without reading article-level rows. Sales are selected by date, regardless of source file."""
    store = snapshot_store(spark, folder)
    if not days.is_empty:
        totals = read_daily_totals(spark, folder, get_required_sales_periods(days))
        recompute_snapshots(
            totals, store, list_snapshots_in_period(days), leap_rule, from_totals=True
        )
    return store


def _loaded_files_store(spark: SparkSession, folder: str) -> PublishedTable:
    schema = "source_file string, landed_at timestamp_ntz, part string, load_no int"
    return PublishedTable(spark, f"{folder}/loaded_files", schema, ("load_no",))


def _aggregate_for_write(raw: DataFrame, encoder: GroupKeyEncoder) -> DataFrame:
    """Aggregate by date and encoded group into evenly sized partitions that each cover few months."""
    partitioner = DayRangePartitioner(raw)
    parsed = _parse_with_row_count(encoder.encode(raw))
    if partitioner.crowded:
        return _aggregate_daily_totals(parsed, encoder.keys).hint(
            "rebalance", "sale_month"
        )
    # Keep columns that rarely change between rows adjacent to improve shuffle compression.
    projected = parsed.select(
        "sale_month",
        DATE_COLUMN,
        "last_landed_at",
        "row_count",
        *reversed(encoder.keys),
        *MEASURES,
    )
    return _aggregate_daily_totals(
        partitioner.deal(projected, encoder.keys), (RANGE_NO, *encoder.keys)
    ).drop(RANGE_NO)


def _parse_with_row_count(raw: DataFrame) -> DataFrame:
    derived_columns = {
        "row_count": lit(1),
        "last_landed_at": col("landed_at"),
        "sale_month": month_start(DATE_COLUMN),
    }
    return parse_sales(raw).withColumns(derived_columns)


def _aggregate_daily_totals(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    last_landed_at = F.max("last_landed_at").alias("last_landed_at")
    return rows.groupBy("sale_month", DATE_COLUMN, *keys).agg(
        *sum_columns(("row_count", *MEASURES)), last_landed_at
    )
