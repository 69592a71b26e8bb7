"""Legacy snapshots that predate the snapshot store, with a file name column and year-suffixed measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.file_names import (
    matches_snapshot_pattern,
    snapshot_date,
    snapshot_kind,
    year_suffix,
)
from tillbook.schema import KEYS, MEASURES, ddl, paired_column_names


def _measure_columns(year: int) -> list[str]:
    return [
        f"{measure}{year_suffix(sale_year)}"
        for measure in MEASURES
        for sale_year in (year, year - 1)
    ]


def archive_schema(year: int) -> str:
    """Return the DDL schema of an archive that compares ``year`` with the previous year."""
    return f"file_name string, {ddl(KEYS, 'string')}, {ddl(_measure_columns(year), 'double')}"


def parse_archived_snapshots(archive: DataFrame, year: int) -> DataFrame:
    """Convert archived rows to the snapshot store's column layout, keeping ``file_name``.

    Partially written and unrelated files are excluded because their names do not match the snapshot pattern.
    """
    file_name = col("file_name")
    return (
        archive.filter(matches_snapshot_pattern(file_name))
        .withColumnsRenamed(
            dict(zip(_measure_columns(year), paired_column_names(MEASURES)))
        )
        .withColumns(
            {"kind": snapshot_kind(file_name), "as_of": snapshot_date(file_name)}
        )
        .filter(col("as_of").isNotNull())
        .select(file_name, "kind", "as_of", *KEYS, *paired_column_names(MEASURES))
    )
