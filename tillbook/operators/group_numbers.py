"""Encode a group's eleven string key columns as two surrogate IDs to reduce shuffle size.

Groups have high cardinality, but are combinations of few stores and few merchandise lines. Each of those gets an ID
from a small lookup table, and the strings are restored in the task that writes the result.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    grouping,
    monotonically_increasing_id,
    raise_error,
    when,
)

from tillbook.operators.joins import fits_broadcast, null_safe_join
from tillbook.schema import KEYS
from tillbook.task_sizes import small_tasks
from tillbook.workspace import materialize

_STORE_COLUMNS = ("store_code", "store_desc")
_KEY_COLUMNS_BY_ID = {
    "goods_no": tuple(key for key in KEYS if key not in _STORE_COLUMNS),
    "store_no": _STORE_COLUMNS,
}
# An aggregated row takes two to three times as many shuffle bytes with string keys as with IDs.
_NARROWING = 3


class GroupKeyEncoder:
    """Assigns surrogate IDs to group keys and computes ``row_count`` in the same pass.

    Rows share IDs if and only if their keys are equal, including nulls. ``keys`` lists the grouping columns of the
    encoded rows. If the lookup is too large to broadcast, these are the original keys and encoding is a no-op.
    """

    def __init__(self, rows: DataFrame):
        id_type = (
            when(grouping("store_code") == 0, "store_no")
            .otherwise("goods_no")
            .alias("stands_for")
        )
        key_counts = rows.groupingSets(
            list(map(list, _KEY_COLUMNS_BY_ID.values())), *KEYS
        ).agg(id_type, count("*").alias("n"))
        key_ids = materialize(
            key_counts.withColumn("number", monotonically_increasing_id())
        )
        self.row_count: int = (
            key_ids.filter("stands_for = 'store_no'").agg(F.sum("n")).first()[0] or 0
        )
        self._lookups = {
            id_col: broadcast(
                key_ids.filter(col("stands_for") == id_col).select(
                    *key_cols, col("number").alias(id_col)
                )
            )
            for id_col, key_cols in (
                _KEY_COLUMNS_BY_ID if fits_broadcast(key_ids) else {}
            ).items()
        }
        self.keys: tuple[str, ...] = tuple(self._lookups) or KEYS
        self._spark = rows.sparkSession

    def small_tasks(self) -> AbstractContextManager[None]:
        """Return a context manager that sets task sizes for shuffling and writing the encoded rows."""
        return small_tasks(
            self._spark, self.row_count, _NARROWING if self._lookups else 1
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace string keys with IDs. ``rows`` must be all or a subset of the rows the encoder was built from."""
        unknown_key_error = raise_error(
            "the rows have changed since their groups were numbered"
        )
        for id_col, lookup in self._lookups.items():
            rows = null_safe_join(
                rows, lookup, _KEY_COLUMNS_BY_ID[id_col], "left"
            ).drop(*_KEY_COLUMNS_BY_ID[id_col])
            rows = rows.withColumn(id_col, coalesce(id_col, unknown_key_error))
        return rows

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace IDs with the original string keys, without a shuffle."""
        return self.with_texts(rows).drop(*self._lookups)

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Restore the string keys like ``decode``, but keep the IDs, which are faster to sort by."""
        for id_col, lookup in self._lookups.items():
            rows = rows.join(lookup, id_col, "left")
        return rows
