"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return the words of a text in order, or an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(pattern), 0)


def lottery(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit("lottery"), *keys), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for each array element."""
    return transform(array(value), lambda x: body(x))[0]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but prevent a later filter from recomputing it for each use."""
    return df.withColumn(name, explode(array(value)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid a collision with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
