"""File-level audits of CSV headers, field values and the year in each file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
    year,
)

from tillbook.functions.amounts import zero_if_null, sum_where, sum_columns
from tillbook.functions.csv_fields import field_count
from tillbook.functions.dates import two_digit_year
from tillbook.functions.file_names import file_year
from tillbook.functions.parsing import parse_amount, parse_date
from tillbook.functions.text import deterministic_max_by
from tillbook.operators.csv_lines import with_header
from tillbook.schema import DATE_COLUMN, KEYS, MEASURES

REQUIRED_COLUMNS = (DATE_COLUMN, *KEYS, *MEASURES)


def audit_headers(lines: DataFrame) -> DataFrame:
    """Report whether each file would be loaded, its missing and extra columns, and its malformed line counts."""

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    required = lit(list(REQUIRED_COLUMNS))
    is_data = col("is_data")
    file_checks = {
        "selected": file_year("file_name").isNotNull(),
        "missing_columns": format_names(array_except(required, "names")),
        "other_columns": format_names(
            array_except(array_remove("names", ""), required)
        ),
    }
    field_count_diff = when(is_data, field_count(col("line_text")) - col("width"))
    return (
        with_header(lines, **file_checks)
        .withColumn("surplus", field_count_diff)
        .groupBy("file_name", *file_checks)
        .agg(
            count_if(is_data).alias("data_lines"),
            count_if(col("surplus") < 0).alias("short_lines"),
            count_if(col("surplus") > 0).alias("long_lines"),
            count_if(is_data & (col("line_text") == col("header"))).alias(
                "repeated_headers"
            ),
        )
    )


def count_rejects(raw: DataFrame) -> DataFrame:
    """Return null and invalid counts and the most frequent invalid value per file and typed column."""
    parsers = {DATE_COLUMN: parse_date, **dict.fromkeys(MEASURES, parse_amount)}
    checks = {f"{name}_missing": col(name).isNull() for name in parsers}
    checks |= {
        name: when(parse(col(name)).isNull(), col(name))
        for name, parse in parsers.items()
    }
    # Pre-aggregate before the unpivot: a file's valid rows have identical check results and collapse to one row.
    pattern_counts = raw.groupBy(
        "source_file", *[check.alias(name) for name, check in checks.items()]
    ).count()
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"{name}_missing").alias("missing"),
            col(name).alias("invalid_text"),
        )
        for name in parsers
    ]
    is_invalid = col("invalid_text").isNotNull()
    return (
        pattern_counts.select("source_file", "count", inline(array(*column_structs)))
        .groupBy("source_file", "column_name", "missing", "invalid_text")
        .agg(*sum_columns(["count"]))
        .groupBy("source_file", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            zero_if_null(sum_where(col("missing"), "count")).alias("null_count"),
            zero_if_null(sum_where(is_invalid, "count")).alias("invalid_count"),
            deterministic_max_by("invalid_text", when(is_invalid, col("count"))).alias(
                "commonest_invalid"
            ),
        )
    )


def find_misfiled_sales(sales: DataFrame) -> DataFrame:
    """Summarize, per file and sale year, the rows the nightly job misses because it selects files by year."""
    with_file_year = sales.withColumn("file_year", file_year("source_file"))
    reason = when(col("file_year").isNull(), "file_not_matched").otherwise("other_year")
    return (
        with_file_year.filter(
            ~col("file_year").eqNullSafe(two_digit_year(col(DATE_COLUMN)))
        )
        .groupBy(
            "source_file",
            year(DATE_COLUMN).alias("sale_year"),
            "file_year",
            reason.alias("reason"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct("store_code").alias("store_count"),
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            *sum_columns(["netsales"]),
        )
    )
