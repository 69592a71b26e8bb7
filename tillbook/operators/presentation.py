"""Format results for output: cast to double, add year suffixes and sort by key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.types import DecimalType

from tillbook.functions.dates import two_digit_year
from tillbook.functions.file_names import year_suffix
from tillbook.schema import KEYS


def as_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after the final aggregation, to keep sums exact."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        rows.withColumns({name: expr(f"double(`{name}`)") for name in decimal_cols})
        if decimal_cols
        else rows
    )


def with_year_suffix(rows: DataFrame, year: int) -> DataFrame:
    """Cast totals to double and rename by year: for 2020, ``qty_cur`` to ``qty20`` and ``qty_prev`` to ``qty19``."""
    suffixes = {"cur": year_suffix(year), "prev": year_suffix(year - 1)}
    names = [
        re.sub(r"_(cur|prev)$", lambda match: suffixes[match[1]], name)
        for name in rows.columns
    ]
    return as_doubles(rows).toDF(*names)


def with_year_labels(snapshots: DataFrame) -> DataFrame:
    """Label each row of multi-year snapshots with the years that ``_cur`` and ``_prev`` refer to."""
    as_of = col("as_of")
    labels = [
        two_digit_year(as_of).alias("cur_yy"),
        two_digit_year(as_of, years_back=1).alias("prev_yy"),
    ]
    other_cols = [name for name in snapshots.columns if name not in ("kind", "as_of")]
    return snapshots.select("kind", "as_of", *labels, *other_cols)


def key_ordering(keys: Sequence[str] = KEYS) -> list[Column]:
    """Return sort expressions for the keys: ascending UTF-8 byte order, nulls last."""
    return [asc_nulls_last(key) for key in keys]


def sort_by_keys(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sort rows by the key columns in ascending order, nulls last."""
    return rows.orderBy(*key_ordering(keys))
