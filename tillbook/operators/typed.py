"""Parsing of raw string sales columns into dates and decimal amounts."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, substring, when, year

from tillbook.functions.dates import month_start
from tillbook.functions.file_names import file_year
from tillbook.functions.parsing import has_invalid_amount, parse_amount, parse_date
from tillbook.functions.periods import Period, date_string_in_any_period
from tillbook.schema import DATE_COLUMN, MEASURES


def parse_sale_dates(
    raw: DataFrame, within: Iterable[Period] | None = None
) -> DataFrame:
    """Parse the sale date and drop rows where it is invalid, leaving the other columns as strings.

    The ``within`` filter is applied to the raw string so that Parquet statistics can be used for data skipping.
    """
    sale_date = col(DATE_COLUMN)
    if within is not None:
        raw = raw.filter(date_string_in_any_period(sale_date, within))
    # A generator is evaluated once per row. A plain column would be parsed again in every downstream date filter.
    return raw.withColumn(DATE_COLUMN, explode(array(parse_date(sale_date)))).filter(
        sale_date.isNotNull()
    )


def parse_sales(raw: DataFrame, within: Iterable[Period] | None = None) -> DataFrame:
    """Apply ``parse_sale_dates`` and parse the measures. Non-numeric measures become null and their rows are kept."""
    amounts = {
        name: parse_amount(col(name)) for name in MEASURES if name in raw.columns
    }
    return parse_sale_dates(raw, within).withColumns(amounts)


def prepare_rows_for_load(raw: DataFrame) -> DataFrame:
    """Apply ``parse_sales`` and add the sale year, sale month and ``bad_measures``, the count of unparseable values."""
    non_null_count = reduce(
        add, (col(name).isNotNull().cast("int") for name in MEASURES)
    )
    parsed = parse_sales(raw.withColumn("bad_measures", non_null_count))
    invalid_count = col("bad_measures") - non_null_count
    return parsed.withColumns(
        {
            "sale_year": year(DATE_COLUMN),
            "sale_month": month_start(DATE_COLUMN),
            "bad_measures": invalid_count,
        }
    )


def reject_reason() -> Column:
    """Return ``bad_date`` for a raw row with an invalid date, ``bad_number`` for an invalid measure, otherwise null."""
    return when(parse_date(col(DATE_COLUMN)).isNull(), "bad_date").when(
        has_invalid_amount(MEASURES), "bad_number"
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their ``reject_reason`` in a ``reason`` column."""
    return raw.withColumn("reason", reject_reason()).filter(col("reason").isNotNull())


def filter_matching_file_year(raw: DataFrame) -> DataFrame:
    """Return the raw rows whose sale year matches the year of their source file.

    The nightly job reads each year's sales from that year's files only.
    """
    source_year = (
        col("file_year") if "file_year" in raw.columns else file_year("source_file")
    )
    return raw.filter(source_year == substring(DATE_COLUMN, 3, 2))
