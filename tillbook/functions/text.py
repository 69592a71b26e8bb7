"""Deterministic selection of string values, and row hashing for duplicate detection."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, sha2, struct, to_json, unhex, when


def deterministic_max_by(value: Column | str, score: Column) -> Column:
    """Aggregate to the value with the highest score, breaking ties by the smallest value.

    Rows with a null score are ignored. Unlike ``max_by``, the result never depends on row order.
    """
    value = col(value) if isinstance(value, str) else value
    candidate = struct((-score).alias("cost"), value.alias("value"))
    return F.min(when(score.isNotNull(), candidate))["value"]


def fingerprint(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 digest of the string columns, to avoid shuffling wide values.

    JSON encoding preserves field boundaries and distinguishes nulls from empty strings.
    """
    return unhex(sha2(to_json(array(*columns)), 256))
