"""Test the audits on small inputs against hand-computed results. All invalid values are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tests.rows import archived, make_sale
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES


def test_reports_header_mismatches_and_malformed_lines(answer):
    header = ",".join([DATE_COLUMN, *KEYS[:-1], *MEASURES[1:], "b", "", '"Z,"', "b"])
    texts = [header, header, "  ", "1,2", "," * 19, "," * 20, '"a,b"' + "," * 19]
    lines = [
        {"file_name": "sales_article_20.csv", "line_no": n + 5, "line_text": text}
        for n, text in enumerate(texts)
    ]
    valid_header = ",".join([DATE_COLUMN, *KEYS, *MEASURES])
    lines.append(
        {
            "file_name": "sales_article_20.csv.tmp",
            "line_no": 1,
            "line_text": valid_header,
        }
    )
    assert answer("csv_header_audit", "*", csv_lines=lines) == [
        ("sales_article_20.csv", True, "netsales,system", "Z,,b", 5, 1, 1, 1),
        ("sales_article_20.csv.tmp", False, "", "", 0, 0, 0, 0),
    ]


def test_most_frequent_invalid_value_breaks_ties_by_byte_order(answer):
    rows = [
        make_sale("2020-01-01", qty=text) for text in ("😀", "Ａ", None, " 1e2 ")
    ] + [make_sale("2020-02-30", ppn="")]
    actual = {row[1]: row[2:] for row in answer("reject_counts", "*", rows)}
    expected_rejects = {
        "qty": (5, 1, 2, "Ａ"),
        "ppn": (5, 0, 1, ""),
        DATE_COLUMN: (5, 0, 1, "2020-02-30"),
    }
    assert actual == dict.fromkeys(MEASURES, (5, 0, 0, None)) | expected_rejects


def test_reports_sales_excluded_by_file_year_filter(answer):
    misfiled = {"source_file": "sales_article_200101.csv"}
    rows = [
        make_sale("2019-12-30", 1, **misfiled),
        make_sale("2019-12-31", 2, store_code=None, **misfiled),
    ]
    rows += [
        make_sale("2020-01-01", 4, **misfiled),
        make_sale("2020-01-01", None, source_file="x.bak"),
    ]
    assert answer("file_year_audit", "*", rows) == [
        (
            "sales_article_200101.csv",
            2019,
            "20",
            "other_year",
            2,
            1,
            "2019-12-30",
            "2019-12-31",
            3,
        ),
        (
            "x.bak",
            2020,
            None,
            "file_not_matched",
            1,
            1,
            "2020-01-01",
            "2020-01-01",
            None,
        ),
    ]


def test_detects_duplicates_by_raw_text_across_files(answer):
    rows = (
        [make_sale("2020-01-01", 100)] * 2
        + [make_sale("2020-01-01", 100, source_file="b")]
        + [make_sale("2020-01-01", "1e2")] * 2
    )
    assert answer("repeated_rows_audit", "*", rows) == [
        ("1", "2020-01", 5, 2, 1, 500, 200)
    ]


def test_balance_audit_tolerates_exactly_one_cent(answer):
    amounts = {"netsales": "100.1", "ppn": "10.1", "cogs": None}
    rows = [
        make_sale("2020-01-01", sales=total, **amounts)
        for total in ("110.21", "110.19", "110.2101", "110.18")
    ]
    assert answer("measure_balance_audit", "*", rows) == [
        ("1", "2020-01", "profit", 0, 0, 4, 0),
        ("1", "2020-01", "vat", 2, 2, 0, 0.0301),
    ]


def test_reports_totals_one_and_five_days_after_month_end(answer):
    landing_times = {
        2**n: datetime(2020, 2, *time)
        for n, time in enumerate([(1, 23, 59), (2,), (5, 23), (6,)])
    }
    rows = [
        make_sale("2020-01-31", amount, landed_at=time)
        for amount, time in landing_times.items()
    ]
    assert answer("late_arrival_effect", "*", rows) == [
        ("1", "2020-01", 1, 7, 15, 4, 1, 6)
    ]


def test_hierarchy_parents_overlap_when_date_ranges_share_one_day(answer):
    parents = [("a", 1), ("a", 3), ("b", 3), ("c", 4), (None, 2)]
    rows = [
        make_sale(f"2020-01-0{day}", directorate_code=parent) for parent, day in parents
    ]
    assert answer("hierarchy_conflicts", "*", rows) == [
        ("div", "1", "a", 2, "2020-01-01", "2020-01-03", True),
        ("div", "1", "b", 1, "2020-01-03", "2020-01-03", True),
        ("div", "1", "c", 1, "2020-01-04", "2020-01-04", False),
    ]


def test_detects_gap_spanning_leap_day(answer):
    rows = [
        make_sale("2020-02-27"),
        make_sale("2020-03-02", None),
        make_sale("2020-03-03"),
    ]
    rows += [
        make_sale("2020-02-29", store_code="2"),
        make_sale("2020-03-01", store_code=None),
    ]
    assert answer("store_day_gaps", "*", rows) == [
        ("1", "2020-02-28", "2020-03-01", 3, 1)
    ]


def test_day_at_exactly_five_median_absolute_deviations_is_not_an_outlier(answer):
    def make_monday_sales(store: str, *amounts: object) -> list[dict]:
        return [
            make_sale(date(2020, 1, 6) + timedelta(weeks=n), x, store_code=store)
            for n, x in enumerate(amounts)
        ]

    baseline = ["9.9", "9.9", "9.9", "10.1", "10.1", "10.1"]
    rows = (
        make_monday_sales("1", "9.5", "10.6", *baseline)
        + make_monday_sales("too few", 99, *baseline)
        + make_monday_sales("flat", 99, *[1] * 7)
    )
    assert answer("daily_sales_outliers", "*", rows) == [
        ("1", "2020-01-13", 10.6, 8, 10, 0.1, pytest.approx(6))
    ]


def test_snapshot_calendar_reports_daily_coverage(answer):
    rows = [
        archived("mtd-2020-01-02"),
        archived("mtd-2020-01-02"),
        archived("mtd-2020-01-04", store_code=None),
    ]
    rows += map(
        archived,
        ["ytd-2019-12-31", "mtd-2020-06-18", "mtd-2020-06-19", "mtd-2020-01-32"],
    )
    columns = "kind as_of row_count store_count latest_available closes_month"
    actual = answer("snapshot_calendar", columns, snapshot_archive=rows)
    assert len(actual) == 2 * 170
    assert actual[:4] + actual[169:171] == [
        ("mtd", "2020-01-01", 0, 0, None, False),
        ("mtd", "2020-01-02", 2, 1, "2020-01-02", False),
        ("mtd", "2020-01-03", 0, 0, "2020-01-02", False),
        ("mtd", "2020-01-04", 1, 0, "2020-01-04", True),
        ("mtd", "2020-06-18", 1, 1, "2020-06-18", False),
        ("ytd", "2020-01-01", 0, 0, "2019-12-31", False),
    ]


def test_snapshot_reconciliation_tolerates_five_cents(answer):
    amounts = {
        "ytd-2020-01-31": 10,
        "mtd-2020-01-31": 9.95,
        "ytd-2020-02-05": 15,
        "mtd-2020-02-05": 4.9499,
    }
    rows = [
        archived(name, amount)
        for name, amount in {
            **amounts,
            "ytd-2020-03-05": 99,
            "mtd-2020-03-05": 1,
        }.items()
    ]
    rows.append(archived("mtd-2020-02-05", 2, store_code=None))
    columns = "as_of store_code ytd_value opening_value mtd_value difference"
    assert answer("snapshot_reconcile", columns, snapshot_archive=rows) == [
        ("2020-02-05", None, 0, 0, 2, -2),
        ("2020-02-05", "1", 15, 10, 4.9499, 0.0501),
    ]


def test_snapshot_movements_reset_each_month(answer):
    snapshots = {
        "01-10": {"same": 1, "up": 1, "gone": 4},
        "01-20": {"same": 1, "up": 3, "new": None},
    }
    snapshots["02-01"] = {"up": 5}
    rows = [
        archived(f"mtd-2020-{day}", n, cat=cat)
        for day, groups in snapshots.items()
        for cat, n in groups.items()
    ]
    assert answer(
        "snapshot_movements",
        "as_of prev_as_of cat movement qty_change",
        snapshot_archive=rows,
    )[3:] == [
        ("2020-01-20", "2020-01-10", "gone", "removed", -4),
        ("2020-01-20", "2020-01-10", "new", "added", 0),
        ("2020-01-20", "2020-01-10", "up", "changed", 2),
        ("2020-02-01", None, "up", "added", 5),
    ]
