"""Helpers for parsing and building sales and snapshot file names."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    regexp_extract_all,
    replace,
    url_decode,
)

from tillbook.functions.parsing import ISO_DATE_PATTERN

# Sales files are named sales_article_<yy>*.csv; archived snapshots sales-<kind>-<yyyy-MM-dd>.RDS.
_SALES_FILE_PATTERN = r"sales_article_([0-9]{2}).*\.csv"
_SNAPSHOT_FILE_PATTERN = rf"\Asales-(ytd|mtd)-{ISO_DATE_PATTERN}\.RDS\z"


def year_suffix(year: int) -> str:
    """Return the two-digit year used in file and column names."""
    return f"{year % 100:02d}"


def sales_file_glob(suffix: str = "[0-9][0-9]") -> str:
    """Return the glob pattern for sales files with the given two-digit year (default: any year)."""
    return f"sales_article_{suffix}*.csv"


def parse_file_year(file_name: str) -> str | None:
    """Like ``file_year``, but for a single Python string."""
    match = re.fullmatch(_SALES_FILE_PATTERN, file_name, re.DOTALL)
    return match and match[1]


def file_year(file_name: Column | str) -> Column:
    """Extract the two-digit year from a sales file name; null if the name does not match."""
    return get(regexp_extract_all(file_name, lit(rf"(?s)\A{_SALES_FILE_PATTERN}\z")), 0)


def unescape_name(name: Column) -> Column:
    """Decode the ``%xx`` escapes in a name taken from a file URI, preserving plus signs."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def matches_snapshot_pattern(file_name: Column) -> Column:
    """Check whether the name matches the snapshot file pattern. Its date may still be invalid."""
    return file_name.rlike(_SNAPSHOT_FILE_PATTERN)


def snapshot_kind(file_name: Column) -> Column:
    """Extract the snapshot kind from a name that passes ``matches_snapshot_pattern``."""
    return file_name.substr(len("sales-") + 1, len("ytd"))


def snapshot_date(file_name: Column) -> Column:
    """Extract the as-of date from a name that passes ``matches_snapshot_pattern``; null if the date is invalid."""
    return file_name.substr(len("sales-ytd-") + 1, len("yyyy-MM-dd")).try_cast("date")


def snapshot_name(kind: Column, as_of: Column) -> Column:
    """Build a snapshot name without the file extension."""
    return concat_ws("-", lit("sales"), kind, as_of.cast("string"))


def archive_file_name(kind: str, as_of: date) -> str:
    """Build the archive file name for a snapshot."""
    return f"sales-{kind}-{as_of.isoformat()}.RDS"
