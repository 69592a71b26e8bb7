"""Column expressions for splitting raw CSV lines into fields.

``from_csv`` pads or truncates every line to a fixed schema. Headers vary in width, and validation needs
each line's actual field count, so these expressions split a line into an array instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

# Matches a quoted field with backslash escapes, or an unquoted field, up to the next comma.
_FIELD_AND_COMMA = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Check whether the line has only spaces and control characters, so Spark's CSV reader skips it."""
    return ~line.rlike(r"[^\x00-\x20]")


def field_count(line: Column) -> Column:
    """Count the fields in the line, including empty ones."""
    unquoted_count = octet_length(line) - octet_length(replace(line, lit(","))) + 1
    return when(line.contains('"'), size(_split_raw_fields(line))).otherwise(
        unquoted_count
    )


def split_fields(line: Column) -> Column:
    """Split the line into unquoted, unescaped fields, including empty ones."""
    return when(
        line.contains('"'), transform(_split_raw_fields(line), _unquote)
    ).otherwise(split(line, ","))


def find_column_index(name: str, header_column: str) -> Column:
    """Return the first zero-based index of ``name`` in the array column ``header_column``, or -1 if absent."""
    return expr(f"int(array_position(`{header_column}`, '{name}')) - 1")


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    return (
        when(~(field.startswith('"') & field.endswith('"')), field)
        .when(field.contains("\\"), regexp_replace(unquoted, r'\\(["\\])', "$1"))
        .otherwise(unquoted)
    )
