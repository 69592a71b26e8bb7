"""Test that late-arriving rows and resent days update only the affected snapshots and months, exactly once."""

from datetime import date, datetime

import pytest

from tests.conditions import Stopped, fail_before_nth_commit
from tests.rows import raw_sales, make_sale, sales, values
from tillbook.functions.periods import Period
from tillbook.plans import daily, daily_totals, monthly
from tillbook.plans.restating import add_late_sales, restate_resent_days
from tillbook.sources.stores import month_store, snapshot_store

TOTALS_COLUMNS = ("kind", "as_of", "netsales_cur", "netsales_prev")


def march(day: int) -> date:
    return date(2020, 3, day)


def march_midnight(day: int) -> datetime:
    return datetime(2020, 3, day)


def test_late_sales_update_only_existing_snapshots_exactly_once(spark, folder, caplog):
    on_time_sale = make_sale("2020-03-01", "0.1", landed_at=march_midnight(4))
    sales_df = sales(
        spark,
        [on_time_sale, make_sale("2020-02-01", "0.2"), make_sale("2019-03-02", 4)],
    )
    snapshot_table = snapshot_store(spark, folder)
    for day in (march(1), march(3)):
        daily.store_snapshots(
            sales_df, snapshot_table, Period(day, day), landed_by=march_midnight(4)
        )
    files_before = snapshot_table.read([("mtd", march(1))]).inputFiles()
    assert [len(add_late_sales(sales_df, folder)) for _ in range(2)] == [3, 0]
    assert caplog.text.count("nothing added") == 1
    snapshot_table = snapshot_store(spark, folder)
    assert values(snapshot_table.read(), *TOTALS_COLUMNS) == [
        ("mtd", march(1), 0.1, None),
        ("mtd", march(3), 0.1, 4),
        ("ytd", march(1), 0.3, None),
        ("ytd", march(3), 0.3, 4),
    ]
    assert snapshot_table.read([("mtd", march(1))]).inputFiles() == files_before


def test_late_sales_are_not_double_counted_after_refresh_and_failed_commit(
    spark, folder, monkeypatch
):
    sales_df = sales(
        spark,
        [
            make_sale(march(1), amount, landed_at=march_midnight(day))
            for amount, day in ((10, 2), (5, 12), (1, 13))
        ],
    )
    snapshot_table = snapshot_store(spark, folder)
    daily.store_snapshots(
        sales_df,
        snapshot_table,
        Period(march(2), march(10)),
        landed_by=march_midnight(11),
    )
    daily.store_snapshots(
        sales_df,
        snapshot_table,
        daily.get_lookback_period(march(12)),
        landed_by=march_midnight(12),
    )
    monthly.run_month_close(spark, folder, march(1), march(12))
    fail_before_nth_commit(monkeypatch, 2)
    with pytest.raises(Stopped):
        add_late_sales(sales_df, folder)
    add_late_sales(sales_df, folder)
    assert values(snapshot_store(spark, folder).read(), "netsales_cur") == [(16,)] * 20
    assert values(month_store(spark, folder).read(), "netsales_cur") == [(16,)]


def test_resent_day_replaces_its_sales_and_preserves_other_partitions(spark, folder):
    original_rows = [
        make_sale("2020-02-28", 1),
        make_sale("2019-03-02", 2, cat="gone"),
        make_sale("2019-03-02", 4, store_code=None),
    ]
    daily_totals.load_new_files(raw_sales(spark, original_rows), folder)
    snapshot_table = daily_totals.store_snapshots_from_totals(
        spark, folder, Period(date(2020, 2, 28), march(2))
    )
    month_table = monthly.run_month_close(spark, folder, date(2020, 2, 1), march(3))
    versions_before = snapshot_table.version(("ytd", march(1))), month_table.version(
        ("2020-02",)
    )

    newer_rows, older_rows = (
        [make_sale("2019-03-02", n, source_file="resend", landed_at=march_midnight(n))]
        * 2
        for n in (8, 7)
    )
    for resent_rows in (newer_rows, older_rows, newer_rows):
        assert restate_resent_days(raw_sales(spark, resent_rows), folder) == [
            ("mtd", march(2)),
            ("ytd", march(2)),
        ]
        snapshot_table = snapshot_store(spark, folder)
        month_table = month_store(spark, folder)
        assert values(
            month_table.read(), "month", "store_code", "cat", "qty_cur", "qty_prev"
        ) == [
            ("2020-02", "1", "1", 1, None),
            ("2020-03", None, "1", None, 4),
            ("2020-03", "1", "1", None, 16),
        ]
    assert (
        snapshot_table.version(("ytd", march(1))),
        month_table.version(("2020-02",)),
    ) == versions_before

    refreshed_table = daily_totals.store_snapshots_from_totals(
        spark, folder, Period(march(3), march(3))
    )
    assert values(refreshed_table.read([("ytd", march(3))]), "qty_cur", "qty_prev") == [
        (None, 4),
        (1, 16),
    ]


def test_snapshots_without_daily_totals_cannot_be_restated(spark, folder):
    daily.store_snapshots(
        sales(spark, [make_sale(march(1))]),
        snapshot_store(spark, folder),
        Period(march(2), march(2)),
    )
    with pytest.raises(ValueError, match="daily totals"):
        restate_resent_days(raw_sales(spark, [make_sale(march(2))]), folder)
