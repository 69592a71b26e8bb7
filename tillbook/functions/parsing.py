"""Strict parsing of string columns. Invalid values become null instead of failing the job."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from tillbook.schema import AMOUNT_TYPE

# Spark's casts are more lenient than the sales file format: they accept "2020-1-5", a trailing time,
# tabs and non-ASCII digits. A regex checks the characters first, and the cast validates the rest.
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL_PATTERN = r"\A[-+. 0-9]++\z"
_SCIENTIFIC_PATTERN = r"\A[-+. 0-9]++[eE][-+]?+[0-9]++ *+\z"
# The format of nearly all amounts. A matching number never overflows, even when rounded up.
_PLAIN_NUMBER_PATTERN = r"-?+[0-9]{1,13}+(?:\.[0-9]++)?+"


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with optional sign, exponent and surrounding spaces; null if invalid or out of range."""
    # Rescaling "1e-99999999" as a decimal would take minutes. Casting to double quickly shows that it rounds to zero.
    magnitude = F.abs(text.try_cast("double"))
    scientific_text = when(magnitude < 1e-5, "0").when(magnitude < 1e15, text)
    numeric_text = when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_text
    )
    return numeric_text.try_cast(AMOUNT_TYPE)


def has_invalid_amount(columns: Sequence[str]) -> Column:
    """Check whether any of the columns has a non-null value that cannot be parsed as an amount.

    As a fast path, one regex match over the concatenated values accepts most rows. Only the rest are parsed per value.
    """
    concatenated = concat_ws(";", *[coalesce(column, lit("0")) for column in columns])
    all_plain = concatenated.rlike(
        rf"\A{';'.join([_PLAIN_NUMBER_PATTERN] * len(columns))}\z"
    )
    parse_failures = (
        col(column).isNotNull() & parse_amount(col(column)).isNull()
        for column in columns
    )
    return when(all_plain, False).otherwise(reduce(or_, parse_failures))
