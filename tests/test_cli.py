"""End-to-end CLI tests, from input sales files to stored tables and console output."""

import os
from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.rows import raw_sales, make_sale, table, values, write_csv
from tillbook.cli import main
from tillbook.plans.corrections import CorrectedSalesTable
from tillbook.schema import KEYS
from tillbook.sources.stores import (
    daily_totals_store,
    month_store,
    snapshot_store,
    typed_sales_store,
)
from tillbook.streaming.store_totals import StoreTotals
from tillbook.streaming.to_date import LatestComparison


@pytest.fixture
def run(spark, tmp_path, folder):
    write_csv(
        tmp_path / "in" / "sales_article_19.csv",
        [make_sale("2019-01-02", 1), make_sale("2019-02-01", 2)],
    )
    write_csv(
        tmp_path / "in" / "sales_article_20.csv",
        [make_sale("2020-01-30", 4), make_sale("2020-02-02", 8)],
    )
    placeholders = {
        "FILES": ["--input", str(tmp_path / "in")],
        "STORE": ["--store", folder],
        "NEW": [str(tmp_path / "new")],
    }
    return lambda command: main(
        [arg for token in command.split() for arg in placeholders.get(token, [token])]
    )


def test_snapshot_store_lifecycle(spark, run, folder, tmp_path, capsys):
    run("daily FILES STORE --run-date 2020-02-01 --close")
    assert len(snapshot_store(spark, folder).partitions()) == 10
    run("roll-forward FILES STORE --run-date 2020-02-04 --same-header")
    run("resume FILES STORE --start-date 2020-01-25 --run-date 2020-02-04")
    assert len(snapshot_store(spark, folder).partitions()) == 20

    run("close STORE --run-date 2020-02-04")
    run("month 2020-02 STORE")
    assert "February" in capsys.readouterr().out

    run("thin STORE --run-date 2020-02-04 --keep-days 1")
    assert len(capsys.readouterr().out.splitlines()) == 16
    run("export STORE --year 2020 --to NEW")
    assert values(
        spark.read.parquet(str(tmp_path / "new")), "kind", "as_of", "qty20", "qty19"
    ) == [
        ("mtd", date(2020, 1, 31), 4, 1),
        ("mtd", date(2020, 2, 3), 8, 2),
        ("ytd", date(2020, 1, 31), 4, 1),
        ("ytd", date(2020, 2, 3), 12, 3),
    ]


def test_load_and_stream_commands_are_idempotent(spark, run, folder):
    for _ in range(2):
        run("load FILES STORE")
        run("stream daily-totals FILES STORE")
        run("stream to-date FILES STORE")
    for store in (typed_sales_store(spark, folder), daily_totals_store(spark, folder)):
        assert values(store.read(), "qty") == [(1,), (2,), (4,), (8,)]
    assert values(LatestComparison(spark, folder).read(), "qty_cur", "qty_prev") == [
        (8, 2),
        (12, 3),
    ]


def test_incremental_run_reads_only_new_files(spark, run, folder, tmp_path):
    run("incremental FILES STORE --run-date 2020-02-03")
    write_csv(tmp_path / "in" / "sales_article_20.csv", [make_sale("2020-02-02", 1000)])
    write_csv(
        tmp_path / "in" / "sales_article_2002.csv",
        [make_sale("2020-02-03", 16), make_sale("2019-02-03", 32)],
    )
    run("incremental FILES STORE --run-date 2020-02-04 --close")
    assert values(
        month_store(spark, folder).read(), "month", "qty_cur", "qty_prev"
    ) == [
        ("2020-01", 4, 1),
        ("2020-02", 24, 34),
    ]


def test_month_end_backfill_writes_only_closing_snapshots_across_year_boundary(
    spark, run, folder
):
    run("month-ends FILES STORE --start-date 2019-02-01 --run-date 2020-02-02")
    assert values(
        month_store(spark, folder).read(), "as_of", "qty_cur", "qty_prev"
    ) == [
        (date(2019, 2, 28), 2, None),
        (date(2020, 1, 31), 4, 1),
        (date(2020, 2, 1), None, 2),
    ]
    assert len(snapshot_store(spark, folder).partitions()) == 2 * 13


def test_adding_late_rows_to_imported_archive_is_idempotent(
    spark, run, folder, tmp_path
):
    archive_row = {
        "file_name": "sales-ytd-2020-02-01.RDS",
        **dict.fromkeys(KEYS, "1"),
        "qty20": 1.5,
    }
    table(spark, "snapshot_archive", [archive_row]).write.parquet(
        str(tmp_path / "archive")
    )
    write_csv(tmp_path / "late" / "sales_article_20.csv", [make_sale("2020-01-05", 2)])
    run(f"import --archive {tmp_path}/archive --year 2020 STORE")
    with pytest.raises(ValueError, match="no landing cut-off"):
        run(f"add-late --input {tmp_path}/late STORE")
    for _ in range(2):
        run(f"add-late --input {tmp_path}/late --assume-landed-by 2020-02-02 STORE")
    assert values(snapshot_store(spark, folder).read(), "kind", "qty_cur") == [
        ("ytd", 3.5)
    ]


def test_merge_replaces_resent_days(spark, run, folder, tmp_path):
    raw_sales(
        spark, [make_sale("2020-01-05", 1), make_sale("2020-01-06", 2)]
    ).write.parquet(str(tmp_path / "first"))
    raw_sales(spark, [make_sale("2020-01-05", 4)]).write.parquet(
        str(tmp_path / "resent")
    )
    run(f"merge --start-from {tmp_path}/first --rows {tmp_path}/resent STORE")
    assert values(CorrectedSalesTable(spark, folder).read(), "qty") == [("2",), ("4",)]


def test_query_command_writes_result_to_parquet(spark, run, small_dir, tmp_path):
    run(f"query mtd_compare --data {small_dir} --to NEW")
    assert "netsales20" in spark.read.parquet(str(tmp_path / "new")).columns


def test_adding_late_files_after_daily_run_matches_full_recompute(
    spark, run, folder, tmp_path
):
    run("daily FILES STORE --start-date 2020-01-30 --run-date 2020-02-07 --close")
    write_csv(
        tmp_path / "in" / "sales_article_2002.csv",
        [make_sale("2020-01-29", 16), make_sale("2019-01-29", 100)],
    )
    run("daily FILES STORE --run-date 2020-02-08 --close")
    write_csv(tmp_path / "in" / "sales_article_1902.csv", [make_sale("2019-02-01", 32)])
    run("add-late FILES STORE")
    run("daily FILES --store NEW --start-date 2020-01-30 --run-date 2020-02-08 --close")
    for store in (snapshot_store, month_store):
        assert_same_rows(
            store(spark, folder).read(), store(spark, str(tmp_path / "new")).read()
        )


def test_part_file_directories_are_processed_once_by_every_job(
    spark, run, folder, tmp_path
):
    names = [
        "sales_article_20a.csv/part-0.csv",
        "sales_article_20a.csv/part-1.csv",
        "sales_article_20a.csv/_SUCCESS",
    ]
    for name in [*names, "source_file=sales_article_20b.csv/part=0/part-0.txt"]:
        write_csv(tmp_path / "in" / name, [make_sale("2020-02-02", 16)])
        os.utime(tmp_path / "in" / name, (2e9 - 3e8,) * 2)
    run("stream daily-totals FILES STORE --max-files 1")
    run("incremental FILES STORE --run-date 2020-02-03")
    run("daily FILES --store NEW --run-date 2020-02-03")
    assert_same_rows(
        snapshot_store(spark, folder).read(),
        snapshot_store(spark, str(tmp_path / "new")).read(),
    )

    for job in ("ingest", "to-date", "store-totals"):
        run(f"stream {job} FILES STORE")
    assert values(
        typed_sales_store(spark, folder).read().groupBy().sum("qty"), "*"
    ) == [(63,)]
    assert values(LatestComparison(spark, folder).read(), "qty_cur") == [(56,), (60,)]
    assert StoreTotals(spark, folder).late.read().count() == 7


def test_daily_run_keeps_published_parquet_up_to_date(spark, run, folder, tmp_path):
    for day in (2, 3):
        run(f"daily FILES STORE --run-date 2020-02-0{day} --close --publish NEW")
    snapshots = snapshot_store(spark, folder).read()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/new/snapshots").select(*snapshots.columns),
        snapshots,
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/new/months/month=2020-02"), "qty_cur"
    ) == [(8,)]
