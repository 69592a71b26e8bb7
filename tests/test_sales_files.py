"""Test reading and writing the sales CSV files."""

import gzip
import re

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows
from tests.conditions import setting
from tests.rows import get_physical_plan, make_sale, table, values, write_csv
from tillbook.schema import FIELDS
from tillbook.sources import csv_export, csv_headers
from tillbook.sources.folder import Folder
from tillbook.sources.sales_csv import (
    CsvLayout,
    read_named_files,
    read_sales_files,
    register_sales_files,
)
from tillbook.sources.tables import read_table

SAME_HEADER = CsvLayout(same_header=True)


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    row = make_sale("2020-01-01", qty="007", system="OWN", remark="x")
    write_csv(tmp_path / "sales_article_20_a.csv", [row])
    write_csv(tmp_path / "sales_article_20_b.csv", [row], ["remark", *reversed(FIELDS)])
    write_csv(tmp_path / "sales_article_20_c.csv", [row], ["qty", "tanggal"])
    assert values(
        read_sales_files(spark, str(tmp_path), [2020]),
        "source_file",
        "tanggal",
        "qty",
        "system",
    ) == [
        ("sales_article_20_a.csv", "2020-01-01", "007", "OWN"),
        ("sales_article_20_b.csv", "2020-01-01", "007", "OWN"),
        ("sales_article_20_c.csv", "2020-01-01", "007", None),
    ]


@pytest.mark.parametrize("layout", [CsvLayout(), SAME_HEADER])
def test_files_are_filtered_by_year_in_file_name(spark, tmp_path, layout):
    expected_files = ["sales_article_09 a+b%41.csv", "sales_article_0901.csv"]
    for name in [
        *expected_files,
        "sales_article_10.csv",
        "sales_article_09.csv.bak",
        "old_sales_article_09.csv",
    ]:
        write_csv(tmp_path / name, [make_sale("2009-01-01")])
    (tmp_path / "sales_article_09 0 bytes.csv").touch()
    sales_df = read_sales_files(spark, str(tmp_path), [2008, 2009], layout)
    assert values(sales_df, "file_year", "source_file") == [
        ("09", name) for name in expected_files
    ]


def test_missing_folder_returns_empty_dataframe_with_full_schema(spark, tmp_path):
    write_csv(tmp_path / "sales_article_20.csv", [make_sale("2020-01-01")])
    empty_df = read_sales_files(spark, str(tmp_path / "absent"), [2020])
    assert (empty_df.count(), empty_df.dtypes) == (
        0,
        read_sales_files(spark, str(tmp_path), [2020]).dtypes,
    )


def test_file_header_applies_to_all_input_splits(spark, tmp_path):
    write_csv(
        tmp_path / "sales_article_20_a.csv",
        [make_sale("2020-01-01", qty=str(n)) for n in range(500)],
        FIELDS[::-1],
    )
    write_csv(tmp_path / "sales_article_20_b.csv", [make_sale("2020-01-01", qty="500")])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        actual = values(read_sales_files(spark, str(tmp_path), [2020]), "qty")
    assert sorted(int(qty) for (qty,) in actual) == list(range(501))


def test_header_mismatch_raises_when_same_header_is_set(spark, tmp_path):
    write_csv(tmp_path / "sales_article_20_a.csv", [make_sale("2020-01-01")])
    write_csv(
        tmp_path / "sales_article_20_b.csv", [make_sale("2020-01-01")], FIELDS[::-1]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_sales_files(spark, str(tmp_path), [2020], SAME_HEADER).collect()


@pytest.mark.parametrize("layout", [CsvLayout(), SAME_HEADER])
def test_missing_named_file_raises_instead_of_dropping_other_files(
    spark, tmp_path, layout
):
    write_csv(tmp_path / "sales_article_20_b.csv", [make_sale("2020-01-01")])
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_named_files(
            spark,
            str(tmp_path),
            ["sales_article_20_a.csv", "sales_article_20_b.csv"],
            layout,
        )


def test_reload_replaces_yearly_views(spark, tmp_path):
    for subdir, row_count in (("first", 1), ("second", 3)):
        write_csv(
            tmp_path / subdir / "sales_article_1903.csv",
            [make_sale("2019-03-01")] * row_count,
        )
        register_sales_files(spark, str(tmp_path / subdir))
        assert spark.table("sales_19").count() == row_count


def test_reload_empties_views_for_years_without_files(spark, tmp_path):
    for year in (19, 20):
        write_csv(
            tmp_path / str(year) / f"sales_article_{year}.csv",
            [make_sale(f"20{year}-03-01")],
        )
        register_sales_files(spark, str(tmp_path / str(year)))
    assert [spark.table(f"sales_{year}").count() for year in (19, 20)] == [0, 1]


def test_embedded_carriage_return_does_not_split_record(spark, folder):
    raw_lines = ["store_code,x\ry,qty", '"c\rd",,2', "e\rf,,3"]
    rows = [
        {"file_name": "sales_article_20.csv", "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines)
    ]
    csv_export.write_lines_as_files(table(spark, "csv_lines", rows), folder)
    sales_df = read_sales_files(spark, folder, [2020], csv_export.LINES_LAYOUT)
    assert values(sales_df, "store_code", "qty") == [("c\rd", "2"), ("e\rf", "3")]


@pytest.mark.parametrize("reachable", [True, False])
def test_header_read_skips_content_scan_when_tasks_can_open_files(
    spark, tmp_path, capsys, monkeypatch, reachable
):
    (tmp_path / "a b%.csv").write_bytes(b"\xef\xbb\xbfqty,ppn\r\n1,2\r\n")
    (tmp_path / "blank first.csv").write_bytes(b" \n\nppn\n1\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"cogs\n1\n"))
    (tmp_path / "nothing.csv").write_bytes(b"\n")
    monkeypatch.setattr(csv_headers, "arrow_reaches", lambda _: reachable)
    headers_df = csv_headers.first_lines(
        spark, Folder(spark, str(tmp_path)), [str(tmp_path)], None
    )
    assert values(headers_df, "line") == [("cogs",), ("ppn",), ("qty,ppn",)]
    assert (
        bool(
            re.search(
                "value|content",
                get_physical_plan(headers_df, capsys).partition("ReadSchema")[2],
            )
        )
        != reachable
    )


def test_csv_export_round_trip(spark, awkward_dir, folder):
    raw_df = read_table(spark, awkward_dir, "article_sales").filter(
        "source_file RLIKE '^sales_article_(19|20).*csv$'"
    )
    csv_export.write_sales_files(raw_df, folder)
    actual_df = read_sales_files(spark, folder, [2019, 2020], csv_export.EXPORT_LAYOUT)
    expected_df = raw_df.selectExpr(
        "source_file", *[f"nullif({name}, '') AS {name}" for name in FIELDS]
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_csv_export_fails_if_output_path_exists(spark, awkward_dir, tmp_path):
    with pytest.raises(PySparkException, match="already exists"):
        csv_export.write_sales_files(
            read_table(spark, awkward_dir, "article_sales"), str(tmp_path)
        )
