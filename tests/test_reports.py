"""Test the reports on small inputs against hand-computed values."""

from tests.rows import make_sale, make_yoy_sales


def test_groups_sold_in_only_one_year_are_classified_by_cause(answer):
    rows = [
        *make_yoy_sales(1, None, catdesc="new"),
        *make_yoy_sales(None, 2),
        *make_yoy_sales(4, None, cat="2"),
    ]
    rows += [
        make_sale("2020-11-15", None, store_code=None),
        make_sale("2019-11-16", 8, store_code=None),
    ]
    assert answer("one_sided_groups", "netsales sale_year row_count cause", rows) == [
        (None, 2020, 1, "store"),
        (1, 2020, 1, "relabelled"),
        (2, 2019, 1, "relabelled"),
        (4, 2020, 1, "assortment"),
    ]


def test_codes_use_latest_description_with_byte_order_tiebreak(answer):
    rows = [
        make_sale("2019-05-01", 1, store_desc="A"),
        *(make_sale("2020-05-01", 2, store_desc=desc) for desc in ("😀", "Ａ")),
    ]
    rows += [
        make_sale("2020-06-01", 4, store_desc=None),
        make_sale("2020-11-16", 8, store_desc="late"),
    ]
    rows.append(make_sale("2020-05-01", 16, store_code=None))
    actual = answer("compare_by_codes", "store_code store_desc qty20 qty19", rows)
    assert actual == [(None, None, 16, None), ("1", "Ａ", 8, 1)]


def test_articles_are_remapped_to_latest_complete_hierarchy_path(answer):
    rows = [make_sale("2019-05-01", 1, cat="old"), make_sale("2020-05-01", 2, cat=None)]
    rows.append(make_sale("2019-12-01", 0, cat="now", store_code="2"))
    rows += [
        make_sale("2020-11-16", 0, cat="later"),
        make_sale("2020-05-01", 4, cat="own", article_code=None),
    ]
    actual = answer(
        "compare_on_current_hierarchy", "store_code cat qty20 qty19 moved_rows", rows
    )
    assert actual == [("1", "now", 2, 1, 2), ("1", "own", 4, None, 0)]


def test_subcategories_are_linked_by_shared_articles_regardless_of_sale_date(answer):
    rows = [
        *make_yoy_sales(None, 1, subcat="b", article_code="x"),
        *make_yoy_sales(2, None, subcat="c", article_code="y"),
    ]
    rows += [
        make_sale("2021-01-01", subcat="a", article_code=code)
        for code in ("x", "y", None)
    ]
    rows += [
        *make_yoy_sales(4, None, subcat="d", article_code=None),
        *make_yoy_sales(8, None, subcat=None, article_code="x"),
    ]
    actual = answer(
        "linked_subcategory_compare", "family family_size qty20 qty19", rows
    )
    assert actual == [(None, 0, 8, None), ("a", 3, 2, 1), ("d", 1, 4, None)]


def test_depth_distinguishes_null_codes_from_subtotals(answer):
    rows = make_yoy_sales(1, None, subcat=None) + make_yoy_sales(2, 4, store_code=None)
    actual = answer(
        "hierarchy_subtotals", "depth scope store_code subcat qty20 qty19", rows
    )
    subtotals = [
        ("chain", None, None, 3, 4),
        ("store", None, None, 2, 4),
        ("store", "1", None, 1, None),
    ]
    leaf_rows = [
        ("chain", None, None, 1, None),
        ("chain", None, "1", 2, 4),
        ("store", None, "1", 2, 4),
        subtotals[2],
    ]
    assert actual == [(depth, *row) for depth in range(4) for row in subtotals] + [
        (4, *row) for row in leaf_rows
    ]


def test_sales_share_is_null_unless_total_is_positive(answer):
    rows = (
        make_yoy_sales(6, 1, div="a")
        + make_yoy_sales(-2, -1, div="b")
        + make_yoy_sales(4, None, div="a", store_code="2")
    )
    assert answer("sales_mix_shift", "*", rows) == [
        ("1", "a", 6, 1, 1.5, None, 1.25, None),
        ("1", "b", -2, -1, -0.5, None, -0.25, None),
        ("2", "a", 4, 0, 1, None, 1.25, None),
    ]


def test_stores_with_equal_growth_have_same_rank(answer):
    amounts_by_store = {"a": ("0.3", "0.2"), "b": (3, 2), "c": (1, 2), "d": (1, 0)}
    rows = [
        row
        for store, amounts in amounts_by_store.items()
        for row in make_yoy_sales(*amounts, store_code=store, profit="0.15")
    ]
    assert answer(
        "store_scorecard", "kind store_code growth margin20 margin19 growth_rank", rows
    ) == [
        ("ytd", "a", 0.5, 0.5, 0.75, 1),
        ("ytd", "b", 0.5, 0.05, 0.075, 1),
        ("ytd", "c", -0.5, 0.15, 0.075, 3),
        ("ytd", "d", None, 0.15, None, None),
    ]


def test_store_with_exactly_80_percent_of_trading_days_is_comparable(answer):
    trading_days_by_store = {"at the limit": (4, 5), "below it": (5, 3), None: (1, 1)}
    rows = [
        make_sale(f"{year}-03-0{day + 1}", store_code=store)
        for store, counts in trading_days_by_store.items()
        for year, count in zip((2020, 2019), counts)
        for day in range(count)
    ]
    expected = [
        ("2020-03", "1", 10, 9, 4, 5, -0.2),
        ("2021-03", "1", 0, 10, 0, 0, None),
    ]
    assert answer("like_for_like_growth", "*", rows) == expected


def test_article_ytd_compare_flags_new_and_lost_articles(answer):
    rows = [
        make_sale("2020-11-15", None, article_code="a"),
        make_sale("2019-01-01", 2, article_code="b"),
    ]
    rows += [
        make_sale("2020-11-16", 1, article_code="b"),
        *make_yoy_sales(4, 8, article_code=None),
    ]
    assert answer(
        "article_ytd_compare", "article_code status last_sold qty20 qty19", rows
    ) == [
        (None, "both", "2020-05-01", 4, 8),
        ("a", "new", "2020-11-15", None, None),
        ("b", "lost", "2019-01-01", None, 2),
    ]


def test_top_five_movers_break_ties_in_byte_order_with_nulls_last(answer):
    rows = [
        row
        for subcat in (None, "😀", "Ａ", "a", "Z")
        for row in make_yoy_sales(3, 1, subcat=subcat)
    ]
    rows += (
        make_yoy_sales(9, None, subcat="top")
        + make_yoy_sales(None, 4, subcat="lost")
        + make_yoy_sales(5, 5, subcat="flat")
    )
    tied_gains = [
        ("gain", rank, subcat, 2)
        for rank, subcat in enumerate(["Z", "a", "Ａ", "😀"], start=2)
    ]
    actual = answer("top_movers", "direction place subcat netsales_change", rows)
    assert actual == [("gain", 1, "top", 9), *tied_gains, ("loss", 1, "lost", -4)]


def test_bridge_decomposes_change_into_volume_price_and_assortment(answer):
    rows = [
        make_sale("2019-05-01", 10, qty="3"),
        make_sale("2020-05-01", 16, qty="4"),
        make_sale("2020-05-01", 99, qty=None),
    ]
    rows += make_yoy_sales(7, None, article_code="new") + make_yoy_sales(
        -1, 2, article_code="returned"
    )
    assert answer("price_volume_bridge", "*", rows) == [
        ("1", "1", 12, 3.333333, 2.666667, 4, 22)
    ]


def test_abc_class_changes_after_exactly_80_and_95_percent_cumulative_share(answer):
    amounts_by_article = {
        "a": ("0.8", "79.9999"),
        "b": ("0.15", "10.0001"),
        "c": ("0.025", 10),
        "d": ("0.025", -1),
        None: (9, 9),
    }
    rows = [
        row
        for code, amounts in amounts_by_article.items()
        for row in make_yoy_sales(*amounts, article_code=code)
    ]
    assert answer(
        "article_abc_shift", "article_code place20 class20 place19 class19", rows
    ) == [
        ("a", 1, "A", 1, "A"),
        ("b", 2, "B", 2, "A"),
        ("c", 3, "C", 3, "B"),
        ("d", 4, "C", None, None),
    ]


def test_monthly_crosstab_pivots_months_into_columns(answer):
    rows = [
        make_sale("2020-01-01", 1),
        make_sale("2020-01-31", 2),
        make_sale("2020-12-31", 4),
        make_sale("2018-02-01", None),
    ]
    expected = [(2018, "1", "1", *[None] * 13), (2020, "1", "1", 3, *[None] * 10, 4, 7)]
    assert answer("monthly_crosstab", "*", rows) == expected


def test_vat_running_total_resets_each_year(answer):
    rows = [
        make_sale("2020-01-01", amount, ppn=ppn)
        for amount, ppn in ((100, "10"), (-30, "-3"), (5, "0"), (7, "NA"))
    ]
    rows += [make_sale("2020-03-01", 10, ppn="1"), make_sale("2021-01-01", 20, ppn="2")]
    assert [row[2:] for row in answer("vat_summary", "*", rows)] == [
        ("2020-01", 70, 5, 7, 10, 3, 7),
        ("2020-03", 10, 0, 0, 1, 0, 8),
        ("2021-01", 20, 0, 0, 2, 0, 2),
    ]


def test_streak_requires_three_consecutive_months_of_yoy_decline(answer):
    rows = [make_sale(f"2019-{month:02d}-01", 10) for month in (5, 6, 7, 8, 9, 10)]
    rows += [
        make_sale("2020-05-01", "9.9999"),
        make_sale("2020-08-01", 10),
        *(make_sale(f"2020-0{month}-01", 1) for month in (1, 2, 3)),
    ]
    assert [row[2:] for row in answer("decline_streaks", "*", rows)] == [
        ("2020-05", "2020-07", 3, 20.0001, False),
        ("2021-01", "2021-03", 3, 3, True),
    ]
