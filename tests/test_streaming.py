"""Tests that streaming jobs give the same result regardless of batch boundaries and recover from failures."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from tests.awkward import SCHEMAS
from tests.comparing import assert_same_rows, run_sql
from tests.conditions import Stopped, fail_before_nth_commit
from tests.rows import raw_sales, make_sale, sales, values, write_csv
from tillbook.functions.periods import LEAP_RULES, Period
from tillbook.functions.text import fingerprint
from tillbook.operators.presentation import as_doubles
from tillbook.operators.sweep import compute_daily_comparisons
from tillbook.plans.loading import loaded_per_file
from tillbook.schema import FIELDS
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import typed_sales_store
from tillbook.sources.tables import read_table
from tillbook.statements import load_statement
from tillbook.streaming import close, ingest, queries, resends, store_totals, to_date
from tillbook.streaming.feed import Feed, SalesFileFeed
from tillbook.streaming.replay import replay

JOBS = {
    "ingest": (ingest.ingest_sales, loaded_per_file),
    "to_date": (
        to_date.follow_to_date,
        lambda spark, folder: to_date.LatestComparison(spark, folder).read(),
    ),
    "store_totals": (
        store_totals.follow_store_totals,
        lambda spark, folder: store_totals.StoreTotals(spark, folder).read(),
    ),
}


def replay_out_of_order(df, job, folder) -> None:
    """Replay rows out of order, splitting files, deliveries and duplicate rows across micro-batches."""
    indexed_df = df.withColumn("n", monotonically_increasing_id())
    replay(indexed_df, pmod(xxhash64("n"), lit(3)), job, folder)


@pytest.mark.parametrize("max_pieces", [1, 2, 32])
def test_out_of_order_resends_match_reference_sql(
    spark, awkward_dir, folder, max_pieces
):
    resends.load_store_days(read_table(spark, awkward_dir, "article_sales"), folder)
    job = partial(resends.follow_resends, max_pieces=max_pieces)
    replay_out_of_order(read_table(spark, awkward_dir, "resent_sales"), job, folder)
    stored = as_doubles(resends.read_store_days(spark, folder).drop("resent_at"))
    assert_same_rows(
        stored, run_sql(load_statement(queries.stream_resent_upsert), awkward_dir)
    )


def test_resent_day_does_not_rewrite_month_partition(spark, tmp_path, folder):
    resends.load_store_days(
        raw_sales(spark, [make_sale("2020-03-01", 1), make_sale("2020-03-02", 2)]),
        folder,
    )
    files_before = resends.store_day_store(spark, folder).read().inputFiles()
    raw_sales(spark, [make_sale("2020-03-02", 4)]).coalesce(1).write.parquet(
        str(tmp_path / "landed")
    )
    resends.follow_resends(
        spark, Feed(str(tmp_path / "landed")), folder
    ).awaitTermination()
    assert set(files_before) < set(
        resends.store_day_store(spark, folder).read().inputFiles()
    )
    assert values(resends.read_store_days(spark, folder), "qty") == [(1,), (4,)]


def test_late_row_does_not_rewrite_month_totals(spark, folder):
    state = store_totals.StoreTotals(spark, folder)
    state.apply(
        raw_sales(spark, [make_sale("2020-03-01", 1, landed_at=datetime(2020, 3, 2))]),
        0,
    )
    files_before = state.totals.read().inputFiles()
    state.apply(
        raw_sales(spark, [make_sale("2020-03-01", 2, landed_at=datetime(2021, 3, 2))]),
        1,
    )
    assert set(files_before) < set(state.totals.read().inputFiles())
    assert values(state.read(), "row_count", "late_rows", "netsales") == [(1, 1, 1)]


def test_store_totals_deduplicate_across_batches(spark, awkward_dir, folder):
    replay_out_of_order(
        read_table(spark, awkward_dir, "article_sales"),
        store_totals.follow_store_totals,
        folder,
    )
    state = store_totals.StoreTotals(spark, folder)
    expected = run_sql(load_statement(queries.stream_daily_store_totals), awkward_dir)
    assert_same_rows(as_doubles(state.read()), expected)
    assert state.late.read().count() == sum(expected["late_rows"].to_pylist())


def test_store_totals_handle_edge_case_rows_and_empty_batches(spark, folder):
    state = store_totals.StoreTotals(spark, folder)
    on_time = {"landed_at": datetime(2020, 3, 6, 23, 59)}
    blank = make_sale("2020-03-01", None, store_code=None, **on_time)
    late = make_sale(
        "2020-03-01",
        " 1e2 ",
        store_desc=None,
        cogs="n/a",
        landed_at=datetime(2020, 3, 7),
    )
    skipped = [
        make_sale(None),
        make_sale("2020-02-30"),
        make_sale("2020-03-01", landed_at=None),
    ]
    future = make_sale("9999-12-31", 4, **on_time)
    batches = [
        [],
        skipped,
        [late, late],
        [blank, blank, future, *skipped],
        [blank, blank | {"qty": ""}, future, late],
    ]
    for batch_id, rows in enumerate(batches):
        state.apply(raw_sales(spark, rows), batch_id)
    assert values(state.read(), "store_code", "row_count", "late_rows", "qty") == [
        (None, 2, 0, None),
        ("1", 0, 3, None),
        ("1", 1, 0, 4),
    ]
    assert_same_rows(state.late.read(), raw_sales(spark, [late] * 3))


def test_fingerprints_stored_without_amounts_still_deduplicate(spark, folder):
    first, second = (
        make_sale("2020-03-01", amount, landed_at=datetime(2020, 3, 2))
        for amount in (1, 2)
    )
    table = PublishedTable(
        spark,
        f"{folder}/counted",
        "content binary, tanggal date, sale_month date",
        ["sale_month"],
    )
    table.append(
        raw_sales(spark, [first]).withColumns(
            {"content": fingerprint(FIELDS), "sale_month": col("tanggal")}
        )
    )
    state = store_totals.StoreTotals(spark, folder)
    state.apply(raw_sales(spark, [first, second]), 1)
    assert values(state.read(), "row_count", "qty") == [(1, 2)]


@pytest.mark.parametrize("publication", [1, 2, 3])
def test_store_totals_recover_from_failure_before_any_commit(
    spark, folder, monkeypatch, publication
):
    batch = raw_sales(
        spark,
        [
            make_sale("2020-03-01", 1, landed_at=datetime(2020, 3, 2)),
            make_sale("2020-03-01", 2),
        ]
        * 2,
    )
    fail_before_nth_commit(monkeypatch, publication)
    with pytest.raises(Stopped):
        store_totals.StoreTotals(spark, folder).apply(batch, 0)
    state = store_totals.StoreTotals(spark, folder)
    state.apply(batch, 0)
    assert values(state.read(), "row_count", "late_rows", "qty") == [(1, 2, 1)]
    assert (state.counted.read().count(), state.late.read().count()) == (1, 2)


@pytest.mark.parametrize("leap_rule", LEAP_RULES)
def test_comparison_matches_full_recompute_after_each_batch(spark, folder, leap_rule):
    last_year = ["2019-01-01", "2019-02-27", "2019-02-28", "2019-03-01", "2019-12-31"]
    batches = [
        [*last_year, "2020-02-27"],
        ["2020-02-28", "2019-02-28"],
        ["2020-02-29"],
        ["2020-01-05", "2019-01-01"],
        ["2020-03-01"],
        ["2021-02-28"],
        ["2021-03-01", "2020-02-29"],
    ]
    seen = []
    for batch_id, days in enumerate(batches):
        rows = [
            make_sale(day, 2 ** (len(seen) + n), store_code=day[-1])
            for n, day in enumerate(days)
        ]
        seen += rows
        to_date.LatestComparison(spark, folder, leap_rule).apply(
            raw_sales(spark, rows), batch_id
        )
        as_of = datetime.fromisoformat(max(row["tanggal"] for row in seen)).date()
        expected = compute_daily_comparisons(
            sales(spark, seen), Period(as_of, as_of), leap_rule=leap_rule
        )
        assert_same_rows(
            as_doubles(to_date.LatestComparison(spark, folder).read()),
            as_doubles(expected),
        )


def test_sale_on_max_date_does_not_fail_later_batches(spark, folder):
    state = to_date.LatestComparison(spark, folder)
    for batch_id, day in enumerate(["9999-12-31", "9998-12-31"]):
        state.apply(raw_sales(spark, [make_sale(day, batch_id + 1)]), batch_id)
    assert values(state.read(), "kind", "qty_cur", "qty_prev") == [
        ("mtd", 1, 2),
        ("ytd", 1, 2),
    ]


@pytest.mark.parametrize(
    "name, writes", [("ingest", 2), ("to_date", 2), ("store_totals", 3)]
)
def test_exactly_once_after_failure_before_final_commit(
    spark, tmp_path, monkeypatch, name, writes
):
    job, read_output = JOBS[name]
    on_time = {"landed_at": datetime(2020, 3, 2)}
    rows = [make_sale("2020-03-01", 1, **on_time)] * 2 + [
        make_sale("2019-03-01", 2),
        make_sale("never", 4),
    ]
    raw_sales(spark, rows).coalesce(1).write.parquet(str(tmp_path / "landed"))
    feed = Feed(str(tmp_path / "landed"))
    baseline_dir = str(tmp_path / "calm")
    recovery_dir = str(tmp_path / "stopped")
    job(spark, feed, baseline_dir).awaitTermination()
    fail_before_nth_commit(monkeypatch, writes)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, feed, recovery_dir).awaitTermination()
    job(spark, feed, recovery_dir).awaitTermination()
    assert_same_rows(read_output(spark, recovery_dir), read_output(spark, baseline_dir))


def test_csv_files_are_ingested_once_and_stale_files_are_deleted(
    spark, tmp_path, folder
):
    landing = tmp_path / "landing"
    for n in range(1, 4):
        write_csv(
            landing / f"sales_article_2003 0{n}.csv", [make_sale(f"2020-03-0{n}", n)]
        )
    write_csv(landing / "sales_article_2003.csv.tmp", [make_sale("2020-03-01", 100)])
    for _ in range(2):
        to_date.follow_to_date(
            spark, SalesFileFeed(str(landing), max_files_per_batch=1), folder
        ).awaitTermination()
    state = to_date.LatestComparison(spark, folder)
    assert values(state.read(), "kind", "qty_cur") == [("mtd", 6), ("ytd", 6)]
    assert len(list(Path(folder).glob("to_date/windows/data/*/as_of=*"))) == 2

    ingest.ingest_sales(spark, SalesFileFeed(str(landing)), folder).awaitTermination()
    assert values(loaded_per_file(spark, folder), "source_file")[0] == (
        "sales_article_2003 01.csv",
    )


def test_feed_parses_each_csv_file_with_its_own_header(spark, tmp_path, folder):
    landing = tmp_path / "landing [1]"
    headers = {
        "sales_article_19{a}.csv": FIELDS,
        "sales_article_20%41.csv": FIELDS[::-1],
    }
    for name, columns in {
        **headers,
        "sales_article_20[b].csv": ["qty", "remark", "tanggal"],
    }.items():
        write_csv(landing / name, [make_sale("2020-03-01", 1, qty="7")], columns)
    ingest.ingest_sales(spark, SalesFileFeed(str(landing)), folder).awaitTermination()
    expected = [
        *((name, 7, 1) for name in headers),
        ("sales_article_20[b].csv", 7, None),
    ]
    assert (
        values(loaded_per_file(spark, folder), "source_file", "qty", "profit")
        == expected
    )


def test_file_and_manifest_counts_stay_bounded_over_100_batches(
    spark, tmp_path, folder
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(100):
        arrow_table = pa.Table.from_pylist(
            [make_sale("2020-03-01", n)], SCHEMAS["article_sales"]
        )
        pq.write_table(arrow_table, landing / f"{n}.parquet")
    ingest.ingest_sales(
        spark, Feed(str(landing), max_files_per_batch=1), folder
    ).awaitTermination()
    sales_table = typed_sales_store(spark, folder)
    assert values(sales_table.read(), "qty") == [(n,) for n in range(100)]
    assert max(sales_table.file_counts().values()) <= 32
    assert len(list(Path(folder).glob("sales/published/*.json"))) <= 3


def test_feed_starts_with_no_sales_files(spark, tmp_path, folder):
    ingest.ingest_sales(spark, SalesFileFeed(str(tmp_path)), folder).awaitTermination()
    assert loaded_per_file(spark, folder).collect() == []
