"""Test approximations against exact results, and models against brute force or held-out data."""

import logging
import random
from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.rows import raw_sales, make_sale, sales, values
from tillbook.catalog import discover_queries
from tillbook.functions.periods import Period, to_date
from tillbook.models import (
    forecasts,
    peers,
    queries,
    raking,
    sketches,
    slices,
    subcategories,
)
from tillbook.sources.tables import read_sales
from tillbook.statements import has_statement, with_shared_ctes

YTD_COMPARISON = to_date("ytd", date(2020, 11, 15))
QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in discover_queries().items()
    if not has_statement(query)
}
parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "medium_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_sql(sql: str, data_dir: str) -> list[dict]:
    return run_sql(with_shared_ctes(sql), data_dir).to_pylist()


def make_yoy_sales_by_group(
    amounts_by_group: dict[tuple, tuple], group_cols=("store_code", "div")
) -> list[dict]:
    days = ("2020-05-01", "2019-05-01")
    return [
        make_sale(day, amount, **dict(zip(group_cols, key)))
        for key, amounts in amounts_by_group.items()
        for day, amount in zip(days, amounts)
    ]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect() == []


@parametrize_datasets
def test_approx_distinct_article_counts_are_within_five_percent(spark, data_dir):
    sql = """
        WITH sold AS (
            SELECT scope, if(scope = 'store', store_code, NULL) AS store, strftime(tanggal, '%Y-%m') AS month,
                article_code
            FROM dated_sales, (VALUES ('store'), ('chain')) scopes(scope) WHERE article_code IS NOT NULL
        )
        SELECT scope, store, month, count(*), count(DISTINCT article_code), (
            SELECT count(DISTINCT article_code) FROM sold earlier
            WHERE earlier.scope = sold.scope AND earlier.store IS NOT DISTINCT FROM sold.store
                AND earlier.month BETWEEN sold.month[:4] AND sold.month
        ) FROM sold GROUP BY scope, store, month"""
    expected = {
        fields[:3]: fields[3:]
        for fields in (tuple(row.values()) for row in run_reference_sql(sql, data_dir))
    }
    actual = {
        tuple(row[:3]): row[3:]
        for row in queries.approx_articles_sold(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        assert list(actual[key][1:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_estimate_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    sales_df = spark.range(200_000).selectExpr(
        "'1' AS store_code", "DATE '2020-01-01' AS tanggal", "id AS article_code"
    )
    without_duplicates, with_duplicates = (
        values(
            sketches.estimate_distinct_articles(df), "month_articles", "ytd_articles"
        )
        for df in (
            sales_df,
            sales_df.union(sales_df.where("article_code % 3 = 0")).repartition(3),
        )
    )
    assert without_duplicates == with_duplicates
    assert without_duplicates[0] == pytest.approx((200_000, 200_000), rel=0.05)


@parametrize_datasets
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT strftime(tanggal, '%Y-%m') AS month, div, list(netsales::DOUBLE ORDER BY netsales) AS amounts
        FROM dated_sales WHERE netsales IS NOT NULL GROUP BY ALL"""
    sorted_amounts = {
        (row["month"], row["div"]): row["amounts"]
        for row in run_reference_sql(sql, data_dir)
    }
    actual = queries.approx_netsales_quantiles(spark, data_dir).collect()
    assert {(row.month, row.div): row.value_count for row in actual} == {
        key: len(v) for key, v in sorted_amounts.items()
    }
    for row in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = [
                rank
                for rank, amount in enumerate(
                    sorted_amounts[row.month, row.div], start=1
                )
                if amount == value
            ]
            assert (
                min(abs(rank - quantile * row.value_count) for rank in ranks)
                <= 0.002 * row.value_count + 1
            )


def test_frequent_articles_are_detected_in_long_tailed_data(spark):
    sales_df = spark.range(600_000).selectExpr(
        "DATE '2020-01-01' AS tanggal",
        "CASE 1 WHEN id % 3 THEN 'hot' WHEN id % 500 THEN 'often' WHEN id % 1100 THEN 'rare' ELSE string(id) END"
        " AS article_code",
    )
    expected = dict(
        sales_df.where("article_code IN ('hot', 'often')")
        .groupBy("article_code")
        .count()
        .collect()
    )
    actual = sketches.find_frequent_articles(sales_df, share=0.0013).collect()
    assert {row.year_rows for row in actual} == {600_000}
    assert {row.article_code: row.estimated_rows for row in actual} == pytest.approx(
        expected, abs=600_000 * 0.0013 / 4
    )


@parametrize_datasets
def test_frequent_articles_respect_both_thresholds(spark, data_dir):
    sql = """
        SELECT year(tanggal) AS sale_year, article_code, count(*) AS n,
            sum(n) OVER (PARTITION BY sale_year)::INT AS total
        FROM dated_sales WHERE article_code IS NOT NULL GROUP BY 1, 2"""
    actual = {
        tuple(row[:2]): row[2:]
        for row in queries.approx_frequent_articles(spark, data_dir).collect()
    }
    for year, code, count, total in (
        row.values() for row in run_reference_sql(sql, data_dir)
    ):
        if (year, code) in actual:
            assert count >= 0.001 * total
            assert actual[year, code] == (
                pytest.approx(count, abs=0.0005 * total),
                total,
            )
        else:
            assert count < 0.002 * total


@pytest.mark.parametrize(
    "data_dir", ["small_dir", "medium_dir", "large_dir"], indirect=True
)
def test_forecasts_outperform_baselines(spark, data_dir, caplog):
    def sum_squared_errors(pdf: pd.DataFrame, predicted) -> float:
        return ((predicted - pdf.actual_netsales) ** 2).sum()

    with caplog.at_level(logging.INFO, "tillbook"):
        monthly_pdf = queries.month_end_forecast(spark, data_dir).toPandas()
        daily_pdf = queries.daily_sales_forecast(spark, data_dir).toPandas()
    run_rate_baseline = (
        monthly_pdf.mtd_netsales
        * pd.to_datetime(monthly_pdf.month).dt.days_in_month
        / 15
    )
    assert sum_squared_errors(monthly_pdf, monthly_pdf.forecast) < sum_squared_errors(
        monthly_pdf, run_rate_baseline
    )
    assert sum_squared_errors(daily_pdf, daily_pdf.forecast) < min(
        sum_squared_errors(daily_pdf, daily_pdf.last_year_netsales),
        sum_squared_errors(daily_pdf, 0),
    )
    assert caplog.text.count("squared errors") == 2


def test_forecasts_report_actuals_and_are_finite(spark, awkward_dir):
    monthly_df = queries.month_end_forecast(spark, awkward_dir)
    sql = """
        SELECT store_code, strftime(tanggal, '%Y-%m') AS month,
            coalesce(sum(netsales) FILTER (day(tanggal) <= 15), 0)::DOUBLE AS mtd_netsales,
            coalesce(sum(netsales), 0)::DOUBLE AS actual_netsales
        FROM dated_sales WHERE store_code IS NOT NULL AND tanggal BETWEEN '2020-07-01' AND '2021-03-31'
        GROUP BY ALL HAVING min(day(tanggal)) <= 15"""
    assert_same_rows(
        monthly_df.drop("forecast"), run_sql(with_shared_ctes(sql), awkward_dir)
    )
    daily_df = queries.daily_sales_forecast(spark, awkward_dir)
    sql = """
        SELECT store_code, day::DATE AS tanggal,
            coalesce(sum(netsales) FILTER (sold.tanggal = day), 0)::DOUBLE AS actual_netsales,
            coalesce(sum(netsales) FILTER (sold.tanggal + 364 = day), 0)::DOUBLE AS last_year_netsales
        FROM dated_sales sold, generate_series(DATE '2021-03-01', DATE '2021-03-31', INTERVAL 1 DAY) days(day)
        WHERE store_code IS NOT NULL GROUP BY 1, 2 HAVING bool_or(strftime(sold.tanggal, '%Y-%m') = '2021-02')"""
    assert_same_rows(
        daily_df.drop("forecast"), run_sql(with_shared_ctes(sql), awkward_dir)
    )
    assert np.isfinite(monthly_df.toPandas().forecast).all()
    assert daily_df.toPandas().forecast.between(0, np.inf, inclusive="left").all()


def test_forecasts_do_not_leak_future_sales(spark, small_dir):
    sales_df = read_sales(spark, small_dir)
    march = Period(date(2021, 3, 1), date(2021, 3, 31))
    month_end_forecasts = [
        forecasts.forecast_month_end_sales(history_df, march).drop("actual_netsales")
        for history_df in (sales_df, sales_df.where("tanggal <= DATE '2021-03-15'"))
    ]
    daily_forecasts = [
        forecasts.forecast_daily_sales(history_df, march.first).drop("actual_netsales")
        for history_df in (sales_df, sales_df.where("tanggal < DATE '2021-03-01'"))
    ]
    assert_same_rows(*month_end_forecasts)
    assert_same_rows(*daily_forecasts)


@parametrize_datasets
def test_raking_matches_iterative_proportional_fitting(spark, data_dir):
    raked_pdf = queries.raked_baseline(spark, data_dir).toPandas()
    fitted = raked_pdf.netsales19.copy()
    for _ in range(500):
        for key in (raked_pdf.store_code, raked_pdf["div"]):
            totals = [
                column.groupby(key, dropna=False).transform("sum")
                for column in (raked_pdf.netsales20, fitted)
            ]
            fitted *= totals[0] / totals[1]
    np.testing.assert_allclose(raked_pdf.expected, fitted, rtol=1e-9)
    np.testing.assert_allclose(
        raked_pdf.performance, raked_pdf.netsales20 / fitted, rtol=1e-9
    )


def test_raking_handles_weakly_linked_and_disconnected_blocks(spark):
    # The store-division graph is acyclic, so only the current year's table fits the marginal totals.
    cells = {
        ("a", "x"): (10**9, 1),
        ("a", "y"): ("0.01", 5),
        ("b", "y"): (10**9, 10**9),
        (None, None): (3, 4),
    }
    raked_pdf = raking.raked_sales(
        sales(spark, make_yoy_sales_by_group(cells)), YTD_COMPARISON
    ).toPandas()
    np.testing.assert_allclose(
        raked_pdf.expected, raked_pdf.netsales_cur, rtol=1e-6, atol=1e-4
    )


def test_raking_fits_weakly_linked_chain_of_300_divisions(spark):
    rng = random.Random(5)
    cells = {
        (f"{n:03d}", f"{n:03d}"): (rng.randint(10**6, 10**7), rng.randint(10**6, 10**7))
        for n in range(300)
    }
    cells |= {
        (f"{n:03d}", f"{n + 1:03d}"): (rng.randint(1, 50), rng.randint(1, 50))
        for n in range(299)
    }
    raked_pdf = raking.raked_sales(
        sales(spark, make_yoy_sales_by_group(cells)), YTD_COMPARISON
    ).toPandas()
    np.testing.assert_allclose(
        raked_pdf.expected, raked_pdf.netsales_cur, rtol=1e-6, atol=1e-4
    )


def test_raking_is_independent_of_block_size(spark):
    cells = {
        ("a", "x"): (11, 10),
        ("a", None): (20, 21),
        (None, "x"): (29, 30),
        (None, None): (62, 60),
    }
    sales_df = sales(
        spark,
        make_yoy_sales_by_group(
            cells | {("a", "y"): ("0.2", "0.1"), ("b", "y"): (500, 400)}
        ),
    )
    assert_same_rows(
        raking.raked_sales(sales_df, YTD_COMPARISON, block_divisions=1),
        raking.raked_sales(sales_df, YTD_COMPARISON),
        1e-7,
    )


def test_peer_grouping_handles_more_than_ten_thousand_divisions(spark):
    rows = [
        make_sale(None, 1, store_code=str(n % 8), div=str(n)) for n in range(10_001)
    ]
    rows += [
        make_sale(None, 10**6, store_code=str(n), div=f"main {n % 4}") for n in range(8)
    ]
    groups_df = peers.assign_peer_groups(raw_sales(spark, rows))
    assert values(groups_df, "store_code", "peer_group") == [
        (str(n), str(n % 4)) for n in range(8)
    ]


@parametrize_datasets
def test_stores_are_assigned_to_nearest_centroid(spark, data_dir):
    sql = """
        SELECT store_code, div, sum(netsales_amount)::DOUBLE AS netsales FROM parsed_sales
        WHERE store_code IS NOT NULL AND div IS NOT NULL AND netsales_amount > 0 GROUP BY ALL"""
    sales_pdf = (
        pd.DataFrame(run_reference_sql(sql, data_dir))
        .pivot(index="store_code", columns="div", values="netsales")
        .fillna(0)
    )
    groups_pdf = (
        queries.store_peer_groups(spark, data_dir)
        .toPandas()
        .set_index("store_code")
        .loc[sales_pdf.index]
    )
    sales_mix = sales_pdf.div(sales_pdf.sum(axis=1), axis=0)
    centroids = sales_mix.groupby(groups_pdf.peer_group).mean()
    distances = pd.DataFrame(
        {
            name: np.linalg.norm(sales_mix - centroid, axis=1)
            for name, centroid in centroids.iterrows()
        }
    )
    assert len(centroids) == 4
    np.testing.assert_allclose(groups_pdf.netsales, sales_pdf.sum(axis=1))
    np.testing.assert_allclose(groups_pdf.distance, distances.min(axis=1), atol=1e-9)
    for name, members in groups_pdf.groupby("peer_group"):
        assert (name, {len(members)}) == (
            min(members.index, key=str.encode),
            set(members.group_size),
        )


def test_peer_group_count_is_capped_by_distinct_sales_mixes(spark):
    cells = {
        ("a", "x"): (1, 1),
        ("b", "x"): (5, 5),
        ("c", "y"): (1, 1),
        ("d", "y"): (-1, 0),
    }
    groups_df = peers.assign_peer_groups(
        raw_sales(spark, make_yoy_sales_by_group(cells))
    )
    assert values(groups_df, "store_code", "peer_group", "distance") == [
        ("a", "a", 0),
        ("b", "a", 0),
        ("c", "c", 0),
    ]


def test_slices_identify_injected_changes_and_sum_to_total(spark):
    def get_current_year_sales(store: str, division: str) -> int:
        return 20 if store == "3" else 200 if division == "y" else 100

    cells = {
        (str(n), division): (get_current_year_sales(str(n), division), 100)
        for n in range(8)
        for division in "uvwxyz"
    }
    actual = (
        slices.explaining_slices(
            sales(spark, make_yoy_sales_by_group(cells)), YTD_COMPARISON
        )
        .orderBy("place")
        .collect()
    )
    injected_slices = ["store_code = '3'", "div = 'y'"]
    assert [row.slice for row in actual] == [*injected_slices, "rest of the chain"]
    assert [row.netsales_change for row in actual] == [-480, 700, 0]


def test_reclassified_category_is_not_a_growth_driver(spark):
    cells = {
        (division, f"{division}{n}"): (100, 100) for division in "xy" for n in range(20)
    }
    cells |= {
        ("x", "moved"): (0, 100),
        ("y", "moved"): (100, 0),
        ("x", "grown"): (200, 100),
    }
    slices_df = slices.explaining_slices(
        sales(spark, make_yoy_sales_by_group(cells, ("div", "cat"))),
        YTD_COMPARISON,
        count=1,
    )
    assert values(slices_df, "place", "slice")[0] == (1, "cat = 'grown'")


def test_top_slice_matches_brute_force_search(spark):
    rng = random.Random(8)
    group_cols = ("store_code", "cat", "system")
    codes = (["a", "b", None], ["p", "q", "NA", None], ["OWN", "COUNTER"])
    cells = {
        cell: (rng.randint(-20, 200), rng.randint(1, 200)) for cell in product(*codes)
    }

    def score_slice(filters: dict) -> float:
        totals_by_match = defaultdict(lambda: np.zeros(2))
        for cell, (cur, prev) in cells.items():
            totals_by_match[filters.items() <= dict(zip(group_cols, cell)).items()] += (
                cur - prev,
                abs(cur) + prev,
            )
        return sum(change**2 / size for change, size in totals_by_match.values())

    def format_slice(filters: dict) -> str:
        return " and ".join(
            f"{name} is null" if code is None else f"{name} = '{code}'"
            for name, code in filters.items()
        )

    candidates = product(*([..., *column_codes] for column_codes in codes))
    best_slice = max(
        (
            {name: code for name, code in zip(group_cols, c) if code is not ...}
            for c in candidates
        ),
        key=score_slice,
    )
    slices_df = slices.explaining_slices(
        sales(spark, make_yoy_sales_by_group(cells, group_cols)),
        YTD_COMPARISON,
        count=1,
    )
    assert values(slices_df, "place", "slice")[0] == (1, format_slice(best_slice))


@parametrize_datasets
def test_slices_sum_to_chain_totals(spark, data_dir):
    chain_df = discover_queries()["ytd_compare"](
        spark, data_dir, YTD_COMPARISON.cur.last
    )
    slices_df = queries.growth_driver_search(spark, data_dir)
    totals = [
        df.agg(F.sum("netsales20"), F.sum("netsales19")).first()
        for df in (slices_df, chain_df)
    ]
    assert totals[0] == pytest.approx(totals[1])


def test_subcategories_are_predicted_from_descriptions(spark, large_dir):
    articles_pdf = queries.missing_subcat_prediction(spark, large_dir).toPandas()
    train_pdf, test_pdf = (
        articles_pdf[articles_pdf.data_split == split] for split in ("train", "test")
    )
    assert (test_pdf.predicted_subcat == test_pdf.known_subcat).mean() >= 0.7
    assert set(articles_pdf.predicted_subcat.dropna()) <= set(train_pdf.known_subcat)
    assert articles_pdf.groupby("article_desc").predicted_subcat.nunique().max() == 1


def test_subcategory_predictions_use_only_training_labels(spark):
    articles = [
        ("1", "Acme tea", "drinks"),
        ("2", "Acme soap", "care"),
        ("3", "Zenith soap", "care"),
    ]
    articles += [
        ("5", "Zenith TEA", "secret"),
        ("6", "unheard of", None),
        ("7", None, None),
    ]
    rows = [
        make_sale("never", article_code=code, article_desc=description, subcat=subcat)
        for code, description, subcat in articles
    ]
    random.Random(1).shuffle(rows)
    predictions_df = subcategories.predict_subcategories(raw_sales(spark, rows)).where(
        "article_code >= '5'"
    )
    assert values(predictions_df, "article_code", "data_split", "predicted_subcat") == [
        ("5", "test", "care"),
        ("6", "unlabelled", "care"),
        ("7", "unlabelled", None),
    ]
