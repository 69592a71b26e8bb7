"""A raw sales table that supports upserts of resent store days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions.parsing import parse_date
from tillbook.operators.joins import prepare_lookup
from tillbook.operators.resends import (
    DELIVERY_KEYS,
    STORE_DAY_KEYS,
    get_latest_delivery,
)
from tillbook.operators.skew import gather
from tillbook.schema import DATE_COLUMN, RAW_SALES_SCHEMA
from tillbook.sources.published import PublishedTable

_MISSING_STORE_DAY_PARTITION = "none"


class CorrectedSalesTable:
    """Raw sales partitioned by sale date, so that a merge rewrites only the dates that were resent."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{RAW_SALES_SCHEMA}, resent boolean, sale_day string"
        self._table = PublishedTable(
            spark, f"{folder}/raw_sales", schema, ("sale_day",)
        )
        self._quarantine = PublishedTable(
            spark, f"{folder}/rejected_resends", RAW_SALES_SCHEMA
        )

    def load(self, raw: DataFrame) -> None:
        """Overwrite the table with the original deliveries."""
        self._table.replace_all(
            gather(_with_storage_columns(raw, resent=False), ["sale_day"]),
            shuffle=False,
        )

    def merge(self, resends: DataFrame) -> None:
        """Replace the stored rows for each store day with its latest resend.

        Incoming resends are ranked against previously merged ones, so replayed or out-of-order
        files are safe. All affected partitions are replaced atomically.
        """
        staged = _with_storage_columns(resends, resent=True)
        self._set_aside(staged.filter(col("sale_day") == _MISSING_STORE_DAY_PARTITION))
        incoming = staged.filter(col("sale_day") != _MISSING_STORE_DAY_PARTITION)
        affected_partitions = self._table.partitions_of(incoming)
        existing = self._table.read(affected_partitions)

        key_columns = [*STORE_DAY_KEYS, *DELIVERY_KEYS]
        candidates = (
            incoming.select(*key_columns, lit(True).alias("offered"))
            .union(existing.filter("resent").select(*key_columns, lit(False)))
            .groupBy(*key_columns)
            .agg(F.max("offered").alias("offered"))
        )
        latest_incoming = prepare_lookup(
            get_latest_delivery(candidates).filter("offered").select(*key_columns)
        )
        unchanged_rows = existing.join(
            latest_incoming, list(STORE_DAY_KEYS), "left_anti"
        )
        # Unchanged rows are already clustered by sale date when read, so only the new rows need a shuffle.
        new_rows = incoming.join(latest_incoming, key_columns, "left_semi").hint(
            "rebalance", "sale_day"
        )
        self._table.replace(
            unchanged_rows.unionByName(new_rows), affected_partitions, shuffle=False
        )

    def read(self) -> DataFrame:
        """Return the current rows exactly as they were delivered."""
        return self._table.read().drop("resent", "sale_day")

    def quarantined(self) -> DataFrame:
        """Return the resent rows that could not be merged because of a missing store code or an invalid date."""
        return self._quarantine.read()

    def _set_aside(self, invalid_rows: DataFrame) -> None:
        quarantined_files = prepare_lookup(
            self.quarantined().select(*DELIVERY_KEYS).distinct()
        )
        self._quarantine.append(
            invalid_rows.join(quarantined_files, list(DELIVERY_KEYS), "left_anti")
        )


def _with_storage_columns(raw: DataFrame, resent: bool) -> DataFrame:
    has_store_day = (
        col("store_code").isNotNull() & parse_date(col(DATE_COLUMN)).isNotNull()
    )
    sale_day = when(has_store_day, col(DATE_COLUMN)).otherwise(
        _MISSING_STORE_DAY_PARTITION
    )
    return raw.withColumns({"resent": lit(resent), "sale_day": sale_day})
