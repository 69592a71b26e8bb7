"""Parse and validate CSV files stored as numbered lines: ``file_name, line_no, line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    min_by,
    nullif,
    size,
    struct,
    transform,
    trim,
    when,
)

from tillbook.functions.csv_fields import find_column_index, split_fields
from tillbook.operators.joins import prepare_lookup, null_safe_join
from tillbook.operators.typed import reject_reason
from tillbook.schema import FIELDS


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, with its ``header_line_no``, column ``names`` and ``width``."""
    return (
        lines.groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by("line_text", "line_no").alias("header"),
        )
        .withColumn("names", split_fields(col("header")))
        .withColumn("width", size("names"))
    )


def with_header(lines: DataFrame, **header_exprs: Column) -> DataFrame:
    """Join each line to its file's header and the ``header_exprs`` columns derived from it.

    ``is_data`` flags non-blank lines after the header.
    """
    headers = prepare_lookup(extract_file_headers(lines).withColumns(header_exprs))
    is_data = (col("line_no") > col("header_line_no")) & (trim("line_text") != "")
    # After a plain equi-join, grouping by file would reuse the join's partitioning, preventing Spark from
    # splitting a large file's skewed partition. Downstream steps cannot reuse a null-safe join's partitioning.
    return null_safe_join(lines, headers, ["file_name"]).withColumn("is_data", is_data)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its sales fields and first rejection ``reason``, which is null for valid lines."""

    def extract_fields(fields: Column) -> Column:
        field_cols = [
            nullif(get(fields, f"{name}_at"), lit("")).alias(name) for name in FIELDS
        ]
        return struct(size(fields).alias("found"), *field_cols)

    positions = {f"{name}_at": find_column_index(name, "names") for name in FIELDS}
    data_lines = with_header(_ensure_min_partitions(lines), **positions).filter(
        "is_data"
    )
    # A generator is evaluated once per line. Predicate pushdown would inline plain column expressions into
    # any filter on the reason, splitting the line again for every field the filter references.
    parsed = data_lines.select(
        "*", inline(transform(array(split_fields(col("line_text"))), extract_fields))
    )
    reason = (
        when(col("line_text") == col("header"), "repeated_header")
        .when(col("found") != col("width"), "field_count")
        .otherwise(reject_reason())
    )
    return parsed.select(*lines.columns, *FIELDS, reason.alias("reason"))


def _ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition input with too few partitions, since stored lines compress well but are slow to parse."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism)
        if 2 * lines.rdd.getNumPartitions() <= parallelism
        else lines
    )
