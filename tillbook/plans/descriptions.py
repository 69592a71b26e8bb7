"""Slowly changing dimension (SCD Type 2) history of store and merchandise code descriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, lag, lead, row_number

from tillbook.functions.text import deterministic_max_by
from tillbook.operators.labels import unpivot_code_descriptions
from tillbook.schema import DATE_COLUMN, DESCRIPTION_COLUMN_BY_CODE
from tillbook.sources.published import PublishedTable

_SCHEMA = "code_level string, code string, version_no int, description string, valid_from date, valid_to date"


def build_description_history(sales: DataFrame) -> DataFrame:
    """Build one row per code and date range with the same description. The current version has a null ``valid_to``.

    Each day uses its most frequent description, so an occasional misspelling does not create a new version.
    """
    daily_descriptions = (
        unpivot_code_descriptions(sales, DATE_COLUMN)
        .groupBy("code_level", "code", DATE_COLUMN, "description")
        .count()
        .groupBy("code_level", "code", DATE_COLUMN)
        .agg(deterministic_max_by("description", col("count")).alias("description"))
    )
    code_window = Window.partitionBy("code_level", "code").orderBy(DATE_COLUMN)
    version_starts = daily_descriptions.withColumn(
        "earlier", lag("description").over(code_window)
    ).filter("NOT description <=> earlier")
    return version_starts.select(
        "code_level",
        "code",
        row_number().over(code_window).alias("version_no"),
        "description",
        col(DATE_COLUMN).alias("valid_from"),
        date_sub(lead(DATE_COLUMN).over(code_window), 1).alias("valid_to"),
    )


def store_description_history(sales: DataFrame, folder: str) -> PublishedTable:
    """Rebuild the description history table from sales rows with parsed dates."""
    table = PublishedTable(
        sales.sparkSession, f"{folder}/descriptions", _SCHEMA, ("code_level",)
    )
    table.replace(
        build_description_history(sales),
        [(level,) for level in DESCRIPTION_COLUMN_BY_CODE],
    )
    return table
