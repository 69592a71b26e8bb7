"""Tests for column expressions and date arithmetic."""

import csv
import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col

from tests.rows import values
from tillbook.functions import dates, file_names
from tillbook.functions.amounts import ratio, sum_columns_strict, sum_columns
from tillbook.functions.csv_fields import field_count, split_fields
from tillbook.functions.parsing import has_invalid_amount, parse_amount, parse_date
from tillbook.functions.periods import (
    LEAP_RULES,
    Period,
    to_date,
    until_yesterday,
    full_month_comparison,
)
from tillbook.functions.text import deterministic_max_by, fingerprint

FOUR_YEARS = Period(date(2018, 12, 20), date(2022, 1, 10))


def evaluate(spark, column_fn, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"given {data_type}")
    return dict(df.select("given", column_fn(col("given"))).collect())


def reference_parse_amount(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text.strip())
    if number.copy_abs() >= Decimal("99999999999999.99995"):
        return None
    return number.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_parse_amount_matches_strict_reference_parser(spark):
    # Synthetic malformed and unusual numbers.
    inputs = [
        "",
        " ",
        "-",
        ".",
        "NA",
        "NaN",
        "Inf",
        "1,250",
        "12.500,50",
        "(300)",
        "1d",
        "1f",
        "0x10",
        "1_000",
    ]
    inputs += [
        "1e+05",
        "1E-2",
        " 7 ",
        "\t7",
        "7\t",
        "7\n",
        "+3",
        "--3",
        "1 2",
        "1.2.3",
        "5.",
        ".5",
        "1e",
        "e1",
    ]
    inputs += [
        "0.00005",
        "-0.00005",
        "0.00004",
        "99999999999999.9999",
        "99999999999999.99995",
        "1e14",
        "1٢",
        "１",
    ]
    rng = random.Random(3)
    inputs += [
        "".join(rng.choices("0123456789..-+ eE\t,٢", k=rng.randint(1, 5)))
        for _ in range(5000)
    ]
    assert evaluate(spark, parse_amount, inputs) == {
        text: reference_parse_amount(text) for text in inputs
    }


def test_has_invalid_amount_flags_only_rows_with_unparseable_values(spark):
    # Synthetic malformed numbers and boundary values.
    inputs = [
        None,
        "",
        "1",
        "-1.5",
        "1;2",
        ";",
        "1e3",
        "1.",
        " 2",
        "9" * 13 + ".99995",
        "9" * 14,
        "9" * 15,
        "1\n",
    ]
    pairs = [(a, b) for a in inputs for b in inputs]
    invalid_df = spark.createDataFrame(pairs, "a string, b string").filter(
        has_invalid_amount(["a", "b"])
    )
    expected = {
        pair
        for pair in pairs
        if any(
            text is not None and reference_parse_amount(text) is None for text in pair
        )
    }
    assert set(values(invalid_df, "a", "b")) == expected


def test_parse_amount_handles_extreme_exponents(spark):
    # Synthetic extreme values.
    zeros = [
        "1e-9999",
        "1e-10000",
        "-1e-999999999",
        "0e40",
        "0e10000",
        " 0.0E+99999999999999 ",
        "4.9e-5",
    ]
    expected = dict.fromkeys(zeros, 0) | dict.fromkeys(
        ["1E999999999", "1e2147483647", "1e99999999999999", "1.2.3e-9"]
    )
    expected |= {
        "5e-5": Decimal("0.0001"),
        "1e" + "0" * 30 + "2": 100,
        "0." + "0" * 10_000 + "7e10001": 7,
    }
    assert evaluate(spark, parse_amount, expected) == expected


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid = [
        "2019-02-29",
        "2020-3-05",
        "2020-03-10 ",
        "2020-03-10\n",
        "2020-03-10 00:00:00",
        "0000-00-00",
        "NA",
    ]
    parsed = evaluate(spark, parse_date, ["2020-02-29", *invalid])
    assert parsed == {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)}


def test_file_year_requires_full_file_name_match(spark):
    expected = {
        "sales_article_20.csv": "20",
        "sales_article_0903_a.csv": "09",
        "sales_article_2.csv": None,
    }
    expected |= dict.fromkeys(
        [
            "sales_article_2003.csv.bak",
            "old_sales_article_20.csv",
            "SALES_ARTICLE_20.CSV",
        ]
    )
    assert evaluate(spark, file_names.file_year, expected) == expected
    assert {name: file_names.parse_file_year(name) for name in expected} == expected


def test_split_fields_matches_csv_module(spark):
    lines = [
        "a,b",
        ",",
        "a,,b,",
        '"a,b",c',
        '"say \\"hi\\"",x',
        '"",""',
        '"back\\\\",z',
        " a , b ",
    ]
    expected = dict(zip(lines, csv.reader(lines, escapechar="\\", doublequote=False)))
    assert evaluate(spark, split_fields, lines) == expected
    assert evaluate(spark, field_count, lines) == {
        line: len(fields) for line, fields in expected.items()
    }


def test_split_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'x\\",' * 100_000 + '",end'
    assert evaluate(spark, split_fields, [line])[line] == ['x",' * 100_000, "end"]


def test_leap_day_has_empty_prior_year_window_unless_clamped():
    leap_day = date(2020, 2, 29)
    assert to_date("mtd", leap_day).prev.is_empty
    assert to_date("mtd", leap_day, "clamp").prev == Period(
        date(2019, 2, 1), date(2019, 2, 28)
    )
    assert to_date("ytd", date(2021, 2, 28)).prev.last == date(2020, 2, 28)


@pytest.mark.parametrize(
    "arguments", [("qtd", date(2020, 1, 1)), ("ytd", date(2020, 1, 1), "nearest")]
)
def test_to_date_rejects_unknown_kind_or_leap_rule(arguments):
    with pytest.raises(ValueError):
        to_date(*arguments)


def test_period_boundaries():
    assert until_yesterday(date(2020, 3, 10), date(2020, 3, 10)).days() == []
    assert Period(date(2019, 12, 31), date(2020, 1, 1)).months() == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]
    assert full_month_comparison(date(2021, 2, 9), date(2021, 2, 9)).prev == Period(
        date(2020, 2, 1), date(2020, 2, 29)
    )


@pytest.mark.parametrize("kind", ["ytd", "mtd", "wtd"])
def test_prior_year_as_of_bounds_match_comparison_windows(spark, kind):
    sale_dates = Period(date(2019, 1, 1), date(2020, 12, 31)).days()
    bounds = evaluate(
        spark,
        lambda day: array(*dates.prior_year_as_of_bounds(day, kind)),
        sale_dates,
        "date",
    )
    windows = {as_of: to_date(kind, as_of, "clamp").prev for as_of in FOUR_YEARS.days()}
    for day in sale_dates:
        expected = [
            as_of
            for as_of, window in windows.items()
            if window.first <= day <= window.last
        ]
        assert Period(*bounds[day]).days() == expected, day


@pytest.mark.parametrize("leap_rule", LEAP_RULES)
def test_same_day_last_year_matches_prior_year_window_end(spark, leap_rule):
    actual = evaluate(
        spark,
        lambda day: dates.same_day_last_year(day, leap_rule),
        FOUR_YEARS.days(),
        "date",
    )
    windows = {day: to_date("ytd", day, leap_rule).prev for day in actual}
    assert actual == {
        day: None if window.is_empty else window.last for day, window in windows.items()
    }


def test_year_and_month_labels(spark):
    def build_labels(day):
        years = dates.two_digit_year(day), dates.two_digit_year(day, years_back=1)
        return array(*years, dates.month_label(day), dates.month_name(day))

    assert evaluate(spark, build_labels, [date(2000, 3, 10)], "date") == {
        date(2000, 3, 10): ["00", "99", "2000-03", "March"]
    }


def test_reversed_or_null_date_ranges_explode_to_no_rows(spark):
    day = date(2020, 1, 31)
    bounds = [(day, day + timedelta(1)), (day, day - timedelta(1)), (None, day)]
    ranges_df = spark.createDataFrame(bounds, "first date, last date")
    assert (
        ranges_df.select(
            dates.explode_days(ranges_df["first"], ranges_df["last"])
        ).count()
        == 2
    )
    assert (
        ranges_df.select(
            dates.explode_months(ranges_df["first"], ranges_df["last"])
        ).count()
        == 2
    )


def test_sum_columns_ignores_nulls_and_strict_variant_propagates_them(spark):
    grouped = spark.createDataFrame(
        [("a", 1), ("a", None), ("b", 2), ("c", None)], "key string, n int"
    ).groupBy("key")
    assert values(grouped.agg(*sum_columns(["n"])), "key", "n") == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]
    assert values(grouped.agg(*sum_columns_strict(["n"])), "key", "n") == [
        ("a", None),
        ("b", 2),
        ("c", None),
    ]


def test_ratio_is_identical_for_equal_fractions_and_null_for_non_positive_divisor(
    spark,
):
    pairs = [("0.1", "0.3"), ("0.7", "2.1"), ("1", "0"), ("1", "-1")]
    df = spark.createDataFrame(
        [tuple(map(Decimal, pair)) for pair in pairs],
        "a decimal(18,4), b decimal(18,4)",
    )
    assert [row[0] for row in df.select(ratio(df.a, df.b)).collect()] == [
        1 / 3,
        1 / 3,
        None,
        None,
    ]


def test_deterministic_max_by_breaks_ties_by_byte_order(spark):
    df = spark.createDataFrame(
        [("\U0001f600", 2), ("Ａ", 2), ("a", 1), ("b", None)], "text string, score int"
    )
    assert df.agg(deterministic_max_by("text", df.score)).first()[0] == "Ａ"


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("null", "x"),
        ("ab", "c"),
    ]
    assert (
        spark.createDataFrame(pairs, "a string, b string")
        .select(fingerprint("ab"))
        .distinct()
        .count()
        == 6
    )
