"""Test report requests, period closes, histories and trends on small inputs against hand-computed values."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from tests.rows import archived, make_sale


def request(
    request_id: int,
    kind: str | None,
    start_date: str,
    end_date: str,
    store: str | None = "1",
) -> dict:
    date_range = {
        "from_date": date.fromisoformat(start_date),
        "to_date": date.fromisoformat(end_date),
    }
    return {"request_id": request_id, "store_code": store, "kind": kind, **date_range}


REQUESTS = [
    request(1, "ytd", "2020-02-28", "2020-02-29"),
    request(2, "mtd", "2020-12-31", "2021-01-01", store=None),
    request(3, "YTD", "2020-01-01", "2020-01-01"),
    request(4, "mtd", "2020-01-02", "2020-01-01"),
]


def test_period_bounds_are_computed_for_each_requested_day(answer):
    requests = [*REQUESTS[::2], request(5, "mtd", "2000-03-05", "2000-03-05")]
    actual = answer("period_bounds", "*", report_requests=requests)
    assert [row[-1] for row in actual] == [
        "sales-ytd-2020-02-28",
        "sales-ytd-2020-02-29",
        "sales-mtd-2000-03-05",
    ]
    assert [row[:-1] for row in actual] == [
        (
            1,
            "2020-02-28",
            "2020-01-01",
            "2019-01-01",
            "2019-02-28",
            "20",
            "19",
            "2020-02",
            "February",
        ),
        (
            1,
            "2020-02-29",
            "2020-01-01",
            "2019-01-01",
            None,
            "20",
            "19",
            "2020-02",
            "February",
        ),
        (
            5,
            "2000-03-05",
            "2000-03-01",
            "1999-03-01",
            "1999-03-05",
            "00",
            "99",
            "2000-03",
            "March",
        ),
    ]


def test_month_spine_covers_requested_months(answer):
    assert answer("month_spine", "*", report_requests=REQUESTS) == [
        (1, "2020-02-01", "2020-02", "February"),
        (2, "2020-12-01", "2020-12", "December"),
        (2, "2021-01-01", "2021-01", "January"),
    ]


def test_requested_compare_includes_days_without_sales(answer):
    rows = [
        make_sale("2020-01-01", 1),
        make_sale("2020-02-29", 2),
        make_sale("2019-01-01", 4),
        make_sale("2019-03-01", 8),
    ]
    rows += [
        make_sale(day, 16, store_code=None)
        for day in ("2020-11-30", "2020-12-01", "2020-01-01")
    ]
    requests = [
        *REQUESTS,
        request(5, "ytd", "2020-02-28", "2020-02-28", store="unknown"),
    ]
    assert answer(
        "requested_compare",
        "request_id as_of qty_cur qty_prev",
        rows,
        report_requests=requests,
    ) == [
        (1, "2020-02-28", 1, 4),
        (1, "2020-02-29", 3, None),
        (2, "2020-12-31", 16, None),
        (2, "2021-01-01", None, 16),
        (5, "2020-02-28", None, None),
    ]


def test_month_close_uses_latest_complete_mtd_snapshot(answer):
    rows = [
        archived(name, n)
        for n, name in enumerate(
            ["mtd-2020-01-30", "mtd-2020-01-09", "ytd-2020-01-31"] * 2
        )
    ]
    rows += [
        archived("", file_name="sales-mtd-2020-01-31.RDS.tmp"),
        archived("mtd-2020-02-30"),
    ]
    expected_file = "sales-mtd-2020-01-30.RDS"
    assert answer("latest_snapshot", "file_name qty20", snapshot_archive=rows) == [
        (expected_file, 0),
        (expected_file, 3),
    ]


def test_quarter_close_propagates_nulls_but_ignores_missing_months(answer):
    rows = [
        archived("mtd-2020-01-31", 1),
        archived("mtd-2020-01-31", 1),
        archived("mtd-2020-01-30", None),
    ]
    rows += [
        archived("mtd-2020-03-02", 4, netsales19=None),
        archived("mtd-2020-04-01", None),
    ]
    columns = (
        "quarter month_count netsales20 netsales19 known_netsales20 known_netsales19"
    )
    expected = [("2020-Q1", 2, 6, None, 6, 2), ("2020-Q2", 1, None, None, None, None)]
    assert answer("quarter_close", columns, snapshot_archive=rows) == expected


def test_closed_months_are_exported_in_byte_order_with_nulls_last(answer):
    stores = ["Z", "a", "Ａ", "😀", None]
    rows = [
        archived("mtd-2020-01-31", store_code=store) for store in reversed(stores)
    ] * 2
    rows.append(archived("mtd-2020-02-01"))
    expected_january = [
        ("2020-01", position, store, 2)
        for position, store in enumerate(stores, start=1)
    ]
    actual = answer(
        "ordered_month_export",
        "month row_position store_code qty20",
        snapshot_archive=rows,
    )
    assert actual == [*expected_january, ("2020-02", 1, "1", 1)]


def test_only_snapshots_with_changed_totals_are_restated(answer):
    original_rows = [
        make_sale("2020-12-30", 1),
        make_sale("2020-01-01", 2),
        make_sale("2020-12-29", 5, store_code="2"),
    ]
    resent_rows = [
        make_sale("2020-12-30", amount, source_file=name)
        for amount, name in ((8, "a"), (4, "b"))
    ]
    resent_rows.append(
        make_sale("2020-12-30", 99, source_file="z", landed_at=datetime(2021, 1, 1))
    )
    resent_rows += [make_sale("2019-12-31", 16), original_rows[2]]
    assert answer(
        "snapshot_restatement", "*", original_rows, resent_sales=resent_rows
    ) == [
        ("mtd", "2020-12-30", "1", 1, 4, 0, 0),
        ("mtd", "2020-12-31", "1", 1, 4, 0, 16),
        ("ytd", "2020-12-30", "1", 3, 6, 0, 0),
        ("ytd", "2020-12-31", "1", 3, 6, 0, 16),
    ]


def test_backfill_control_totals_around_leap_day(answer):
    rows = [make_sale("2020-02-28", 1), make_sale("2019-02-28", 2)]
    rows += [
        make_sale("2019-02-28", 4, cat="2"),
        make_sale("2020-02-29", None, cat="3"),
    ]
    actual = answer(
        "full_year_backfill",
        "kind as_of group_count half_empty_count qty20 qty19",
        rows,
    )
    expected_february = [("2020-02-28", 2, 1, 1, 6), ("2020-02-29", 2, 1, 1, None)]
    assert actual[:4] == [
        (kind, *totals) for kind in ("mtd", "ytd") for totals in expected_february
    ]
    assert [(row[0], *row[2:]) for row in actual[4:]] == [("ytd", 3, 1, 1, 6)] * 306


def test_reverted_description_starts_new_version(answer):
    descriptions_by_day = {
        1: ["b"],
        3: ["b", "b", "a"],
        5: ["b", "NA"],
        6: [None],
        9: ["b"],
    }
    rows = [
        make_sale(f"2020-01-0{day}", catdesc=desc)
        for day, descriptions in descriptions_by_day.items()
        for desc in descriptions
    ]
    assert answer("description_history", "*", rows)[:3] == [
        ("cat", "1", 1, "b", "2020-01-01", "2020-01-04"),
        ("cat", "1", 2, "NA", "2020-01-05", "2020-01-08"),
        ("cat", "1", 3, "b", "2020-01-09", None),
    ]


def test_sales_trend_matches_least_squares_fit(answer):
    rng, months = random.Random(4), np.arange(28)
    monthly_sales = np.zeros(27)
    monthly_sales[rng.sample(range(27), 6)] = [rng.randint(-50, 900) for _ in range(6)]
    rows = [
        make_sale(date(2019 + t // 12, t % 12 + 1, 5), monthly_sales[t])
        for t in np.flatnonzero(monthly_sales)
    ]
    rows += [row | {"cat": "five months"} for row in rows[:5]] + [
        make_sale("2021-04-01", 999)
    ]

    design_matrix = np.column_stack([months, np.eye(12)[months % 12]])
    coefficients = np.linalg.lstsq(design_matrix[:27], monthly_sales)[0]
    rmse = np.sqrt(np.mean((design_matrix[:27] @ coefficients - monthly_sales) ** 2))
    (actual,) = answer("sales_trend_fit", "active_months slope rmse next_month", rows)
    assert actual == pytest.approx(
        (6, coefficients[0], rmse, design_matrix[27] @ coefficients), abs=1e-6
    )
