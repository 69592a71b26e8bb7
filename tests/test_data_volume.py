"""Tests that jobs avoid unnecessary shuffles, sorts and writes without changing their results."""

import re
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import groupby
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.comparing import assert_same_rows
from tests.conditions import Stopped, setting
from tests.rows import raw_sales, make_sale, sales, values
from tillbook.functions.periods import Period
from tillbook.operators import day_ranges
from tillbook.operators.group_numbers import GroupKeyEncoder
from tillbook.operators.joins import BROADCAST_LIMIT_SETTING
from tillbook.operators.presentation import as_doubles
from tillbook.operators.sweep import compute_daily_comparisons, to_date_cells
from tillbook.plans import daily, daily_totals, monthly, restating
from tillbook.plans.retention import drop_expired
from tillbook.schema import FIELDS, KEYS
from tillbook.sources import csv_export
from tillbook.sources.stores import snapshot_store
from tillbook.streaming.store_totals import StoreTotals
from tillbook.task_sizes import small_tasks

QUARTER = Period(date(2020, 1, 1), date(2020, 3, 31))
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ROWS = [
    make_sale("2020-01-03", 1),
    make_sale("2020-03-12", 2),
    make_sale("2019-02-28", 4, store_desc=None),
    make_sale("2019-03-12", 8, store_desc=""),
    make_sale("2020-02-29", 16, **dict.fromkeys(KEYS)),
]


@dataclass
class DataMovementRecorder:
    """Records the columns of every shuffle, checkpoint and sort-based write."""

    capsys: pytest.CaptureFixture
    shuffles: list[set[str]] = field(default_factory=list)
    checkpoints: list[set[str]] = field(default_factory=list)
    sorting_writes: list[set[str]] = field(default_factory=list)

    def watch(self, df: DataFrame) -> None:
        self.capsys.readouterr()
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", self.capsys.readouterr().out
        )
        self.shuffles += [
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        ]

    def wide_shuffles(self, *columns: str) -> list[set[str]]:
        """Return the shuffles that contain a measure, all string grouping keys and the given columns."""
        with_keys = [
            shuffle for shuffle in self.shuffles if shuffle >= {*KEYS, *columns}
        ]
        return [
            shuffle
            for shuffle in with_keys
            if shuffle & {"sum", "netsales", "netsales_cur"}
        ]


@pytest.fixture
def traffic(spark, capsys, monkeypatch) -> DataMovementRecorder:
    recorder = DataMovementRecorder(capsys)
    dataframe_cls = type(spark.range(1))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def record_write(writer, path):
        df = writer._df
        recorder.watch(df)
        if df.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0":
            recorder.sorting_writes.append(set(df.columns))
        original_parquet(writer, path)

    def record_checkpoint(df):
        recorder.watch(df)
        recorder.checkpoints.append(set(df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return recorder


@pytest.mark.parametrize("limit, key_count", [("1000000", 2), ("0", len(KEYS))])
def test_group_key_encoding_is_unique_and_round_trips(spark, limit, key_count):
    df = sales(spark, ROWS)
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        encoder = GroupKeyEncoder(df)
    assert (len(encoder.keys), encoder.row_count) == (key_count, 5)
    assert len(set(values(encoder.encode(df), *encoder.keys))) == 4
    assert_same_rows(encoder.decode(encoder.encode(df)).select(*df.columns), df)


@pytest.mark.parametrize("given, used", [("1GB", str(16 << 20)), ("16k", "16k")])
def test_small_tasks_caps_partition_size_and_restores_it_on_failure(spark, given, used):
    with setting(spark, MAX_PARTITION_BYTES_KEY, given):
        with pytest.raises(Stopped), small_tasks(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used
            raise Stopped
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == given


def test_backfilled_days_share_files_but_can_be_overwritten_and_expired_individually(
    spark, folder, traffic
):
    df = sales(spark, ROWS)
    store = snapshot_store(spark, folder)
    cutoff = datetime(2022, 1, 1)
    daily.store_snapshots(df, store, QUARTER, landed_by=cutoff)
    assert len(list(Path(folder).glob("snapshots/data/*/kind=*/*"))) == 6
    assert (
        traffic.shuffles and not traffic.wide_shuffles() and not traffic.sorting_writes
    )
    assert [store.has_rows(("ytd", date(2020, 1, day))) for day in (2, 3)] == [
        False,
        True,
    ]

    day = Period(date(2020, 3, 12), date(2020, 3, 12))
    new_df = sales(spark, [make_sale("2020-03-01", 32)])
    daily.store_snapshots(new_df, store, day)
    expected = as_doubles(
        compute_daily_comparisons(df, QUARTER)
        .filter("as_of <> '2020-03-12'")
        .union(compute_daily_comparisons(new_df, day))
    )
    assert_same_rows(snapshot_store(spark, folder).read(), expected)

    expired = drop_expired(store, date(2020, 4, 1))
    assert_same_rows(store.read(), expected.filter(~daily.is_in_snapshots(expired)))
    assert (
        len(list(Path(folder).glob("snapshots/data/*/kind=*/*")))
        == len(store.partitions())
        == 14
    )
    assert set(map(store.note, store.partitions())) == {cutoff.isoformat()}


def test_overlapping_backfill_overwrites_only_its_own_days_in_shared_month(
    spark, folder
):
    store = snapshot_store(spark, folder)
    for amount, start_date in ((1, date(2020, 1, 1)), (2, date(2020, 1, 20))):
        daily.store_snapshots(
            sales(spark, [make_sale("2020-01-01", amount)]),
            store,
            Period(start_date, QUARTER.last),
        )
    expected = [(day, 1 if day < date(2020, 1, 20) else 2) for day in QUARTER.days()]
    assert values(store.read().filter("kind = 'ytd'"), "as_of", "qty_cur") == expected
    assert [name[-10:] for name in store.retired_folders()] == [
        "2020-02-01",
        "2020-03-01",
    ]


def test_resends_restate_long_snapshot_range_without_shuffling_string_keys(
    spark, folder, traffic
):
    daily_totals.load_new_files(raw_sales(spark, ROWS), folder)
    daily_totals.store_snapshots_from_totals(spark, folder, QUARTER)
    assert not traffic.wide_shuffles()
    resent = make_sale("2020-01-03", 64, source_file="resend", cat="new")
    restating.restate_resent_days(raw_sales(spark, [resent]), folder)
    assert not traffic.wide_shuffles("kind")
    expected = compute_daily_comparisons(sales(spark, [resent, *ROWS[1:]]), QUARTER)
    assert_same_rows(snapshot_store(spark, folder).read(), as_doubles(expected))


def test_adding_late_rows_shuffles_snapshots_once_without_string_keys(
    spark, folder, traffic
):
    cutoff = datetime(2020, 3, 14)
    period = Period(date(2020, 3, 11), date(2020, 3, 13))
    df = sales(spark, [*ROWS, make_sale("2020-03-01", 32, landed_at=cutoff)])
    daily.store_snapshots(df, snapshot_store(spark, folder), period, landed_by=cutoff)
    traffic.shuffles.clear()
    restating.add_late_sales(df, folder)
    assert sum("as_of" in columns for columns in traffic.shuffles) == 1
    assert not traffic.wide_shuffles("as_of")
    assert_same_rows(
        snapshot_store(spark, folder).read(),
        as_doubles(compute_daily_comparisons(df, period)),
    )


@pytest.mark.parametrize("leap_rule", ["empty", "clamp"])
def test_month_end_backfill_pre_aggregates_by_month(
    spark, folder, monkeypatch, leap_rule
):
    period = Period(date(2020, 2, 10), date(2021, 3, 15))
    cell_dfs = []
    df = sales(
        spark,
        [
            make_sale(day, n)
            for n, day in enumerate(Period(date(2019, 1, 1), date(2021, 3, 31)).days())
        ],
    )

    def record_cells(*args, **kwargs):
        cell_dfs.append(to_date_cells(*args, **kwargs))
        return cell_dfs[-1]

    monkeypatch.setattr(daily, "to_date_cells", record_cells)
    monthly.backfill_month_ends(df, folder, period, leap_rule)
    # 27 months, with February and March 2020 each split where the prior-year windows for 2021 end.
    assert cell_dfs[0].count() == 29
    store = snapshot_store(spark, folder)
    assert len(store.partitions()) == 28
    expected = compute_daily_comparisons(df, period, leap_rule=leap_rule).filter(
        daily.is_in_snapshots(store.partitions())
    )
    assert_same_rows(store.read(), as_doubles(expected))


def test_streaming_comparison_does_not_sort_input_or_shuffle_string_keys_with_daily_rows(
    answer, traffic
):
    rows = [
        make_sale("2019-03-01", 1, landed_at=datetime(2019, 3, 2)),
        make_sale("2020-03-02", 2),
        make_sale("2020-01-02", 4),
    ]
    assert answer("stream_to_date_compare", "kind qty_cur qty_prev", rows) == [
        ("mtd", 2, 1),
        ("ytd", 6, 1),
    ]
    assert not traffic.wide_shuffles("tanggal")
    assert not any("netsales" in columns for columns in traffic.checkpoints)
    assert not any("shipment" in columns for columns in traffic.sorting_writes)


@pytest.mark.parametrize("file, shuffles", [("id DIV 100", 0), ("id % 8", 1)])
def test_sales_files_are_shuffled_only_when_rows_are_not_colocated(
    spark, folder, monkeypatch, file, shuffles
):
    gather_spy = Mock(wraps=csv_export.gather)
    monkeypatch.setattr(csv_export, "gather", gather_spy)
    columns = [
        f"string({file}) AS source_file",
        *[f"string(id) AS `{name}`" for name in FIELDS],
    ]
    csv_export.write_sales_files(
        spark.range(800, numPartitions=8).selectExpr(*columns), folder
    )
    assert (gather_spy.call_count, len(list(Path(folder).glob("*/*.csv")))) == (
        shuffles,
        8,
    )


def test_daily_job_reads_compressed_files_and_shuffles_totals_without_string_keys(
    answer, traffic, monkeypatch
):
    input_files = []
    original_read = daily.read_sales_files

    def record_read(*args):
        df = original_read(*args)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(daily, "read_sales_files", record_read)
    text = 'two\nlines, "quoted"'
    actual = answer(
        "daily_snapshot_job",
        "kind as_of catdesc qty20",
        [make_sale("2020-04-05", 3, catdesc=text)],
    )
    assert actual == [("mtd", "2020-04-05", text, 3), ("ytd", "2020-04-05", text, 3)]
    assert [name[-7:] for name in input_files] == [".csv.gz"]
    assert not traffic.wide_shuffles("kind")


def test_typed_load_writes_all_rows_across_many_months_without_sorting(answer, traffic):
    months = Period(date(2016, 1, 1), date(2020, 12, 31)).months()
    actual = answer(
        "typed_sales_load", "tanggal", [make_sale(month) for month in months * 2]
    )
    assert actual == [(str(month),) for month in sorted(months * 2)]
    assert not any("bad_measures" in columns for columns in traffic.sorting_writes)


def test_incremental_daily_totals_are_merged_without_shuffling_string_keys(
    answer, traffic
):
    rows = [
        make_sale("2019-12-01", 1, landed_at=datetime(2019, 12, 2)),
        make_sale("2019-12-01", 2),
        make_sale("2020-03-01", 4),
    ]
    actual = answer("daily_totals_incremental", "tanggal row_count qty", rows)
    assert actual == [("2019-12-01", 2, 3), ("2020-03-01", 1, 4)]
    assert not traffic.wide_shuffles()


@pytest.mark.parametrize("limit", ["1000000", "0"])
def test_load_aggregates_and_writes_sales_with_one_shuffle(
    spark, folder, traffic, monkeypatch, limit
):
    monkeypatch.setattr(
        daily_totals, "hint_by_size", lambda files_df: files_df.hint("broadcast")
    )
    rows = [
        *ROWS,
        ROWS[-1],
        make_sale("2020-03-12", None),
        make_sale("2020-03-13", None),
        make_sale("2020-02-30", 32),
    ]
    with setting(spark, BROADCAST_LIMIT_SETTING, limit):
        daily_totals.load_new_files(raw_sales(spark, rows), folder)
    assert sum(bool(columns & {"sum", "netsales"}) for columns in traffic.shuffles) == 1
    assert values(
        daily_totals.read_daily_totals(spark, folder),
        "tanggal",
        "store_desc",
        "row_count",
        "qty",
    ) == [
        (date(2019, 2, 28), None, 1, 4),
        (date(2019, 3, 12), "", 1, 8),
        (date(2020, 1, 3), "1", 1, 1),
        (date(2020, 2, 29), None, 2, 32),
        (date(2020, 3, 12), "1", 2, 2),
        (date(2020, 3, 13), "1", 1, None),
    ]


def test_large_day_is_split_into_balanced_files_clustered_by_merchandise(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", 400)
    rows = [
        make_sale("2020-03-01", store_code=str(n // 5), subcat=str(n % 5))
        for n in range(800)
    ]
    daily_totals.load_new_files(
        raw_sales(spark, [*rows, *rows[:200], *[make_sale("2020-04-01")] * 2]), folder
    )
    parts = [
        pq.ParquetFile(file).read()
        for file in Path(folder).glob("daily_totals/data/*/*=2020-03-01/*.parquet")
    ]
    assert len(parts) == 3 and all(200 < part.num_rows < 330 for part in parts)
    assert [len(list(groupby(part["subcat"].to_pylist()))) for part in parts] == [
        5,
        5,
        5,
    ]
    assert (
        values(daily_totals.read_daily_totals(spark, folder), "qty")
        == [(1,)] * 600 + [(2,)] * 201
    )


@pytest.mark.parametrize("groups, copies", [(2, 50), (200, 150)])
def test_skewed_groups_are_pre_aggregated_before_shuffle(
    spark, folder, traffic, monkeypatch, groups, copies
):
    monkeypatch.setattr(day_ranges, "ROWS_PER_TASK", 100)
    rows = [make_sale("2020-03-01", subcat=str(n)) for n in range(groups)]
    daily_totals.load_new_files(raw_sales(spark, rows + rows[:1] * copies), folder)
    assert any({"sum", "store_no"} <= columns for columns in traffic.shuffles)
    assert values(daily_totals.read_daily_totals(spark, folder), "qty") == [(1,)] * (
        groups - 1
    ) + [(copies + 1,)]


def test_file_without_valid_dates_is_loaded_once_and_adds_no_totals(spark, folder):
    raw_df = raw_sales(spark, [make_sale(None), make_sale("2020-02-30")])
    assert [daily_totals.load_new_files(raw_df, folder) for _ in range(2)] == [
        True,
        False,
    ]
    assert daily_totals.read_daily_totals(spark, folder).isEmpty()


def test_read_current_totals_shuffles_once_with_encoded_keys(spark, folder, traffic):
    daily_totals.load_new_files(raw_sales(spark, ROWS), folder)
    totals_df = daily_totals.read_current_totals(spark, folder)
    traffic.shuffles.clear()
    traffic.watch(totals_df)
    (columns,) = traffic.shuffles
    assert "netsales" in columns and columns.isdisjoint(KEYS)


def test_daily_snapshot_run_shuffles_daily_totals_once_without_string_keys(
    spark, folder, traffic
):
    period = daily.get_lookback_period(date(2020, 3, 15))
    daily_totals.load_new_files(raw_sales(spark, ROWS), folder)
    traffic.shuffles.clear()
    store = daily_totals.store_snapshots_from_totals(spark, folder, period)
    assert not traffic.wide_shuffles()
    assert [
        "tanggal" in columns for columns in traffic.shuffles if "store_no" in columns
    ] == [True, False]
    assert_same_rows(
        store.read(), as_doubles(compute_daily_comparisons(sales(spark, ROWS), period))
    )


def test_store_totals_shuffle_new_day_fingerprints_once_and_deduplicate_across_batches(
    spark, folder, traffic
):
    state = StoreTotals(spark, folder)
    first, second, third = (
        make_sale(date(2020, 3, day), day, landed_at=datetime(2020, 3, 4))
        for day in (1, 2, 3)
    )
    state.apply(raw_sales(spark, [first]), 0)
    traffic.shuffles.clear()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        state.apply(raw_sales(spark, [second, second]), 1)
    assert sum("content" in columns for columns in traffic.shuffles) == 1
    assert not traffic.checkpoints
    state.apply(raw_sales(spark, [first, third, first | {"qty": "8"}]), 2)
    assert values(state.read(), "row_count", "qty") == [(1, 2), (1, 3), (2, 9)]


def test_store_totals_scan_batch_once_and_do_not_rewrite_new_fingerprints(
    spark, folder, monkeypatch
):
    batch_df = raw_sales(
        spark,
        [
            make_sale("2020-03-01", 1, landed_at=datetime(2020, 3, 2)),
            make_sale("2020-03-01", 2),
        ]
        * 2,
    )
    rows_read = spark.sparkContext.accumulator(0)
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def count_read(row):
        rows_read.add(1)
        return row

    def record_write(writer, path):
        written_columns.extend(writer._df.columns)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    state = StoreTotals(spark, folder)
    state.apply(batch_df.rdd.map(count_read).toDF(batch_df.schema), 0)
    assert (rows_read.value, written_columns.count("content")) == (4, 2)
    assert values(state.read(), "row_count", "late_rows", "qty") == [(1, 2, 1)]


def test_streaming_ingest_does_not_sort_landing_typed_or_rejected_rows(answer, traffic):
    rows = [
        make_sale(day, source_file="file") for day in ("2020-03-01", "2019-01-01", None)
    ]
    assert answer("stream_sales_ingest", "loaded_rows quarantined_rows", rows) == [
        (2, 1)
    ]
    assert not traffic.sorting_writes
