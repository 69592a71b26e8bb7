"""Tests for batch jobs: idempotency, failure recovery and persisted output."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.conditions import Stopped, fail_before_nth_commit
from tests.rows import raw_sales, make_sale, sales, table, values, write_csv
from tillbook.functions.periods import LEAP_RULES, Period
from tillbook.operators.presentation import as_doubles
from tillbook.operators.sweep import compute_daily_comparisons
from tillbook.operators.typed import prepare_rows_for_load
from tillbook.plans import daily, daily_totals, exports, loading, monthly, queries
from tillbook.plans.corrections import CorrectedSalesTable
from tillbook.plans.retention import apply_retention_policy
from tillbook.schema import FIELDS
from tillbook.sources.archive import parse_archived_snapshots
from tillbook.sources.stores import (
    daily_totals_store,
    rejected_sales_store,
    snapshot_store,
    typed_sales_store,
)
from tillbook.sources.tables import read_sales, read_snapshots, read_table

TOTALS_COLUMNS = ("kind", "as_of", "netsales_cur", "netsales_prev")


def march(day: int) -> date:
    return date(2020, 3, day)


def test_daily_job_fully_overwrites_only_its_own_partitions(spark, tmp_path, folder):
    write_csv(tmp_path / "first" / "sales_article_20.csv", [make_sale("2020-03-01", 5)])
    write_csv(
        tmp_path / "first" / "sales_article_19.csv",
        [make_sale("2019-03-02", 7), make_sale("2020-03-01", 100)],
    )
    write_csv(
        tmp_path / "second" / "sales_article_20.csv", [make_sale("2020-02-01", 9)]
    )
    daily.run_daily(spark, str(tmp_path / "first"), folder, march(1), march(4))
    for _ in range(2):
        store = daily.run_daily(
            spark, str(tmp_path / "second"), folder, march(3), march(4)
        )
    assert values(store.read(), *TOTALS_COLUMNS) == [
        ("mtd", march(1), 5, None),
        ("mtd", march(2), 5, 7),
        ("ytd", march(1), 5, None),
        ("ytd", march(2), 5, 7),
        ("ytd", march(3), 9, None),
    ]


def test_daily_job_is_noop_on_start_date(spark, tmp_path, folder):
    assert (
        daily.run_daily(spark, str(tmp_path), folder, march(1), march(1)).partitions()
        == []
    )


def test_interrupted_backfill_resumes_from_last_commit(
    spark, awkward_dir, folder, monkeypatch
):
    df = read_sales(spark, awkward_dir)
    period = Period(date(2020, 2, 28), march(2))
    fail_before_nth_commit(monkeypatch, 2)
    with pytest.raises(Stopped):
        daily.resume_backfill(df, snapshot_store(spark, folder), period)
    # The March files have been written but were never committed.
    assert snapshot_store(spark, folder).unused_folders()
    assert daily.resume_backfill(
        df, snapshot_store(spark, folder), period
    ) == daily.list_snapshots_in_period(Period(march(1), march(2)))
    assert daily.resume_backfill(df, snapshot_store(spark, folder), period) == []
    assert_same_rows(
        snapshot_store(spark, folder).read(),
        as_doubles(compute_daily_comparisons(df, period)),
    )


@pytest.mark.parametrize("leap_rule", LEAP_RULES)
@pytest.mark.parametrize(
    "opening_date",
    [date(2020, 2, 27), date(2020, 2, 29), date(2020, 12, 30), date(2021, 2, 28)],
)
def test_roll_forward_matches_full_recompute(
    spark, awkward_dir, folder, opening_date, leap_rule
):
    df = read_sales(spark, awkward_dir).dropna(subset="netsales")
    store = snapshot_store(spark, folder)
    period = Period(opening_date, date.fromordinal(opening_date.toordinal() + 4))
    daily.store_snapshots(df, store, Period(opening_date, opening_date), leap_rule)
    daily.roll_forward(
        df, store, daily.get_last_completed_date(store), period.last, leap_rule
    )
    assert_same_rows(
        store.read(),
        as_doubles(compute_daily_comparisons(df, period, leap_rule=leap_rule)),
    )


def test_month_close_refreshes_open_month_and_skips_months_without_snapshots(
    spark, folder
):
    store = snapshot_store(spark, folder)
    df = sales(
        spark,
        [
            make_sale("2020-01-05", 1),
            make_sale("2020-03-01", 2, store_code=None),
            make_sale("2020-03-04", 4),
        ],
    )
    for day in (date(2020, 1, 20), march(2), march(5)):
        daily.store_snapshots(df, store, Period(day, day))
        monthly_store = monthly.run_month_close(spark, folder, date(2020, 1, 1), day)
    assert monthly_store.partitions() == [("2020-01",), ("2020-03",)]
    closed_df = monthly.read_closed_month(spark, folder, march(1)).select(
        "store_code", "qty20", "qty19", "month_name"
    )
    assert list(map(tuple, closed_df.collect())) == [
        ("1", 4, None, "March"),
        (None, 2, None, "March"),
    ]


def test_retention_preserves_month_close_and_is_idempotent(spark, awkward_dir, folder):
    def close_months():
        return (
            monthly.run_month_close(spark, folder, date(2019, 1, 1), date(2020, 12, 31))
            .read()
            .toArrow()
        )

    snapshot_store(spark, folder).replace(read_snapshots(spark, awkward_dir))
    before = close_months()
    reports = [
        apply_retention_policy(snapshot_store(spark, folder), date(2020, 6, 19))
        for _ in range(2)
    ]
    assert [
        not report_df.filter("outcome = 'expired'").isEmpty() for report_df in reports
    ] == [True, False]
    assert_same_rows(close_months(), before)


def test_export_is_sorted_by_key_across_part_files(spark, awkward_dir, folder):
    exports.export_snapshots(read_snapshots(spark, awkward_dir), 2020, folder)
    for snapshot_dir in Path(folder).glob("kind=*/as_of=*"):
        rows = [
            row
            for part in sorted(snapshot_dir.glob("*.parquet"))
            for row in pq.ParquetFile(part).read().to_pylist()
        ]
        keys = [
            [
                (value is None, (value or "").encode())
                for value in list(row.values())[1:12]
            ]
            for row in rows
        ]
        assert keys == sorted(keys)
        assert [row["row_position"] for row in rows] == [
            keys.index(key) + 1 for key in keys
        ]


def test_unpivot_years_keeps_year_whose_only_value_is_nan(spark):
    archive_df = table(
        spark,
        "snapshot_archive",
        [{"file_name": "sales-ytd-2020-03-01.RDS", "qty19": float("nan")}],
    )
    assert values(
        exports.unpivot_years(parse_archived_snapshots(archive_df, 2020), 2020),
        "sale_year",
    ) == [(2019,)]


def test_long_backfill_writes_all_days_with_one_file_per_directory(
    spark, small_dir, folder
):
    df = read_sales(spark, small_dir)
    store = snapshot_store(spark, folder)
    period = Period(date(2019, 12, 26), march(2))
    daily.store_snapshots(df, store, period)
    assert_same_rows(store.read(), as_doubles(compute_daily_comparisons(df, period)))
    files = store.read().inputFiles()
    assert len({Path(file).parent for file in files}) == len(files)


def test_typed_load_accounts_for_every_row_and_overwrites_on_rerun(spark, folder):
    loading.load_typed_sales(
        raw_sales(spark, [make_sale("2018-01-01"), make_sale("never")]), folder
    )
    # Synthetic malformed values.
    rows = [
        make_sale("2020-01-01"),
        make_sale("2019-01-01", qty="1,250", ppn=None),
        make_sale("2019-02-29"),
        make_sale(None, "NA"),
    ]
    assert loading.load_typed_sales(
        raw_sales(spark, rows), folder
    ) == loading.LoadReport(2, 2, 1)
    assert values(
        typed_sales_store(spark, folder).read(), "sale_year", "bad_measures"
    ) == [(2019, 1), (2020, 0)]
    assert values(
        rejected_sales_store(spark, folder).read(), "reason", "tanggal", "qty"
    ) == [
        ("bad_date", None, "NA"),
        ("bad_date", "2019-02-29", "1"),
        ("bad_number", "2019-01-01", "1,250"),
    ]
    assert (
        loading.read_typed_sales(spark, folder, [Period(march(1), march(2))]).count()
        == 1
    )


def test_every_validated_line_is_loaded_or_quarantined(spark, folder):
    # Synthetic malformed lines.
    raw_lines = [
        "qty,tanggal",
        "1,2020-01-01",
        "",
        "qty,tanggal",
        "1",
        "1,01/01/2020",
        "NA,2020-01-01",
        '"",2020-01-02',
    ]
    rows = [
        {"file_name": "sales_article_20.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    quarantine = loading.load_csv_lines(table(spark, "csv_lines", rows), folder)
    reasons = ["repeated_header", "field_count", "bad_date", "bad_number"]
    assert values(quarantine.read(), "line_no", "reason") == list(
        enumerate(reasons, start=3)
    )
    loaded_df = typed_sales_store(spark, folder).read()
    assert values(loaded_df, "tanggal", "qty") == [
        (date(2020, 1, 1), 1),
        (date(2020, 1, 2), None),
    ]


def test_merging_resends_is_idempotent_and_order_independent(spark, folder):
    def make_resend(suffix: str, hour: int, *rows: dict):
        file_metadata = {
            "source_file": f"resend_{suffix}.csv",
            "landed_at": datetime(2020, 4, 1, hour),
        }
        return raw_sales(spark, [row | file_metadata for row in rows])

    sales_table = CorrectedSalesTable(spark, folder)
    sales_table.load(
        raw_sales(
            spark,
            [
                make_sale("2020-03-01", 1),
                make_sale("2020-03-02", 2),
                make_sale("someday", 3),
            ],
        )
    )
    newer_df = make_resend(
        "a",
        2,
        make_sale("2020-03-01", 4),
        make_sale("2020-03-01", 4),
        make_sale("2020-03-01", 5, store_code=None),
    )
    for resend_df in (
        newer_df,
        make_resend("b", 1, make_sale("2020-03-01", 6), make_sale("2020-05-01", 7)),
        newer_df,
    ):
        CorrectedSalesTable(spark, folder).merge(resend_df)
    sales_table = CorrectedSalesTable(spark, folder)
    assert values(sales_table.read(), "qty") == [("2",), ("3",), ("4",), ("4",), ("7",)]
    assert values(sales_table.quarantined(), "qty") == [("5",)]


def test_load_interrupted_after_ledger_write_is_not_committed(
    spark, folder, monkeypatch
):
    first = make_sale("2020-03-01", 1, source_file="a")
    second = make_sale("2020-03-01", 2, source_file="b")
    assert daily_totals.load_new_files(raw_sales(spark, [first]), folder)
    fail_before_nth_commit(monkeypatch, 2)
    with pytest.raises(Stopped):
        daily_totals.load_new_files(raw_sales(spark, [first, second]), folder)
    assert values(daily_totals.loaded_files(spark, folder), "source_file") == [("a",)]
    assert [
        daily_totals.load_new_files(raw_sales(spark, [first, second]), folder)
        for _ in range(2)
    ] == [True, False]
    assert values(
        daily_totals.read_current_totals(spark, folder), "row_count", "qty"
    ) == [(2, 3)]


def test_merging_resends_preserves_raw_field_values(spark, awkward_dir, folder):
    raw_df = read_table(spark, awkward_dir, "article_sales")
    sales_table = CorrectedSalesTable(spark, folder)
    sales_table.load(raw_df)
    sales_table.merge(raw_df.limit(0))
    assert_same_rows(sales_table.read().select(*FIELDS), raw_df.select(*FIELDS))


def test_resend_rewrites_only_affected_day_partition(spark, folder):
    sales_table = CorrectedSalesTable(spark, folder)
    sales_table.load(raw_sales(spark, [make_sale(march(day)) for day in (1, 2, 3)]))
    files_before = set(sales_table.read().inputFiles())
    sales_table.merge(raw_sales(spark, [make_sale(march(2), 7)]))
    assert [
        Path(file).parent.name
        for file in files_before - set(sales_table.read().inputFiles())
    ] == ["sale_day=2020-03-02"]


def test_late_row_is_appended_without_rewriting_totals(spark, folder):
    daily_totals.load_new_files(
        raw_sales(spark, [make_sale(march(day)) for day in (1, 2, 3)]), folder
    )
    files_before = set(daily_totals_store(spark, folder).read().inputFiles())
    daily_totals.load_new_files(
        raw_sales(spark, [make_sale(march(2), 7, source_file="late")]), folder
    )
    totals_df = daily_totals_store(spark, folder).read()
    assert files_before < set(totals_df.inputFiles()) and totals_df.count() == 4
    assert values(daily_totals.read_current_totals(spark, folder), "qty") == [
        (1,),
        (1,),
        (8,),
    ]


def test_roll_forward_loads_only_opening_snapshots_from_archive(
    spark, small_dir, folder, monkeypatch
):
    monkeypatch.setattr(queries, "new_folder", lambda *_: folder)
    queries.snapshot_roll_forward(spark, small_dir)
    assert min(
        as_of for _, as_of in snapshot_store(spark, folder).partitions()
    ) == date(2020, 6, 17)


def test_compaction_preserves_rows_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, folder, monkeypatch
):
    raw_df = read_table(spark, awkward_dir, "article_sales")
    store = typed_sales_store(spark, folder)
    for load_id, date_pattern in enumerate(("2020-03", "2020-0[34]", "2020-0[345]")):
        store.append(
            prepare_rows_for_load(raw_df.filter(f"tanggal RLIKE '^{date_pattern}'")),
            load_id,
            shuffle=False,
        )
    expected = store.read().toArrow()
    may_files = store.read([(2020, date(2020, 5, 1))]).inputFiles()
    fail_before_nth_commit(monkeypatch, 1)
    with pytest.raises(Stopped):
        loading.compact_sales(spark, folder)

    report = values(
        loading.compact_sales(spark, folder), "month", "files_before", "files_after"
    )
    assert report == [("2020-03", 3, 1), ("2020-04", 2, 1), ("2020-05", 1, 1)]
    compacted_files = set(typed_sales_store(spark, folder).read().inputFiles())
    loading.compact_sales(spark, folder)
    store = typed_sales_store(spark, folder)
    assert set(may_files) < compacted_files == set(store.read().inputFiles())
    assert_same_rows(store.read(), expected)
    store.append(prepare_rows_for_load(raw_sales(spark, [make_sale(march(1))])), 3)
    assert store.read().count() == expected.num_rows + 1
