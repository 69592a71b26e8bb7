"""Extract and look up store and merchandise code descriptions from sales rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, unix_date

from tillbook.functions.text import deterministic_max_by
from tillbook.operators.joins import prepare_lookup
from tillbook.schema import DESCRIPTION_COLUMN_BY_CODE


def unpivot_code_descriptions(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one ``code_level, code, description`` row per level, dropping null codes and descriptions."""
    levels = [
        struct(
            lit(code_col).alias("code_level"),
            col(code_col).alias("code"),
            col(desc_col).alias("description"),
        )
        for code_col, desc_col in DESCRIPTION_COLUMN_BY_CODE.items()
    ]
    return df.select(inline(array(*levels)), *passthrough_cols).dropna(
        subset=["code", "description"]
    )


def with_latest_descriptions(
    df: DataFrame, descriptions: DataFrame, date_col: str
) -> DataFrame:
    """Join each code in ``df`` to its latest description in ``descriptions``, based on ``date_col``."""
    latest = prepare_lookup(
        unpivot_code_descriptions(descriptions, date_col)
        .groupBy("code_level", "code")
        .agg(
            deterministic_max_by("description", unix_date(date_col)).alias(
                "description"
            )
        )
    )
    for code_col, desc_col in DESCRIPTION_COLUMN_BY_CODE.items():
        lookup = (
            latest.filter(col("code_level") == code_col)
            .select("code", "description")
            .toDF(code_col, desc_col)
        )
        df = df.join(lookup, code_col, "left")
    return df
