"""Read sales CSV files as strings, selecting them by the year in the file name and mapping columns by header.

A sales file is either a single file or, as Spark writes large ones, a folder with that name (optionally
prefixed with ``source_file=``) whose part files each start with the header.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, substr, when

from tillbook.functions.file_names import (
    sales_file_glob,
    unescape_name,
    parse_file_year,
    year_suffix,
)
from tillbook.schema import FIELDS, RAW_SALES_SCHEMA
from tillbook.sources.csv_headers import (
    CommonHeaderReader,
    PerFileHeaderReader,
    first_lines,
    line_reader,
)
from tillbook.sources.folder import Folder, escape_glob

_FOLDER_PREFIX = "source_file="
_ANY_PREFIX = f"{{,{_FOLDER_PREFIX}}}"
SALES_FILE_GLOB = _ANY_PREFIX + sales_file_glob()


@dataclass(frozen=True)
class CsvLayout:
    """Format options for the input CSV files."""

    # Assume all files have the same header. This skips the header discovery pass; the read fails
    # if any file has a different header.
    same_header: bool = False
    # Allow line breaks in quoted values. Files are then not splittable, so large ones must arrive as part files.
    multi_line: bool = False
    # Line separator. By default, any carriage return or line feed ends a line.
    line_end: str | None = None


def read_sales_files(
    spark: SparkSession,
    path: str,
    years: Iterable[int],
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Read the sales files for the given years.

    The result has ``file_year``, ``source_file``, ``landed_at``, the sales fields as strings, and ``part``.
    ``part`` is the part file's relative path if the sales file is a folder, and empty otherwise.
    A field is null if it is empty, its line is truncated or its file lacks the column.
    Extra columns are dropped, and years without files contribute no rows.
    """
    folder = Folder(spark, path)
    return _union_years(
        spark,
        _read_by_year(
            spark, folder, _get_globs_by_year(folder, map(year_suffix, years)), layout
        ),
    )


def read_named_files(
    spark: SparkSession,
    path: str,
    names: Iterable[str],
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Like ``read_sales_files``, but read only the named sales files or part files. Fails if any is missing."""
    globs: dict[str, list[str]] = {}
    for name in names:
        globs.setdefault(_extract_file_year(name), []).append(escape_glob(name))
    return _union_years(spark, _read_by_year(spark, Folder(spark, path), globs, layout))


def register_sales_files(
    spark: SparkSession, path: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read all sales files, and create or replace a ``sales_<yy>`` temp view for each year.

    Existing views for years that no longer have files are replaced with empty ones.
    """
    folder = Folder(spark, path)
    dfs_by_year = _read_by_year(
        spark,
        folder,
        _get_globs_by_year(
            folder, map(_extract_file_year, folder.names(SALES_FILE_GLOB))
        ),
        layout,
    )
    views = (
        spark.sql("SHOW VIEWS")
        .filter("isTemporary AND viewName RLIKE '^sales_[0-9]{2}$'")
        .collect()
    )
    empty_dfs = {
        view.viewName.removeprefix("sales_"): _union_years(spark, {}) for view in views
    }
    for suffix, df in (empty_dfs | dfs_by_year).items():
        df.createOrReplaceTempView(f"sales_{suffix}")
    return _union_years(spark, dfs_by_year)


def _extract_file_year(name: str) -> str:
    return parse_file_year(name.partition("/")[0].removeprefix(_FOLDER_PREFIX))


def _get_globs_by_year(folder: Folder, suffixes: Iterable[str]) -> dict[str, list[str]]:
    """Return the glob pattern for each year suffix that has matching files."""
    globs = {
        suffix: _ANY_PREFIX + sales_file_glob(suffix) for suffix in sorted(suffixes)
    }
    return {
        suffix: [glob] for suffix, glob in globs.items() if folder.first_match(glob)
    }


def _union_years(spark: SparkSession, dfs_by_year: dict[str, DataFrame]) -> DataFrame:
    if not dfs_by_year:
        return spark.createDataFrame(
            [], f"file_year string, {RAW_SALES_SCHEMA}, part string"
        )
    return reduce(DataFrame.union, dfs_by_year.values())


def _read_by_year(
    spark: SparkSession,
    folder: Folder,
    globs: Mapping[str, list[str]],
    layout: CsvLayout,
) -> dict[str, DataFrame]:
    """Scan each year separately, so that ``file_year`` is a literal rather than parsed from each row's path."""
    if not globs:
        return {}
    patterns = {
        suffix: list(map(folder.pattern, year_globs))
        for suffix, year_globs in globs.items()
    }
    all_files = list(chain(*patterns.values()))
    if layout.same_header:
        header = CommonHeaderReader(
            spark,
            folder.first_match(next(chain(*globs.values()))),
            all_files,
            layout.line_end,
        )
    else:
        header = PerFileHeaderReader(
            first_lines(spark, folder, all_files, layout.line_end)
        )
    reader = line_reader(spark, layout.line_end).options(
        header=True, multiLine=layout.multi_line
    )
    source_file, part = _split_file_and_part(col("path"), folder)
    columns = [
        source_file.alias("source_file"),
        "landed_at",
        *FIELDS,
        part.alias("part"),
    ]
    return {
        suffix: header.read(reader, files).select(
            lit(suffix).alias("file_year"), *columns
        )
        for suffix, files in patterns.items()
    }


def _split_file_and_part(path: Column, folder: Folder) -> tuple[Column, Column]:
    """Split a file URI into the sales file name directly under ``folder`` and the remaining part file path."""
    path_regex = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{folder.depth}}}/([^/]++)/?+(.*)"
    name = unescape_name(regexp_extract(path, path_regex, 1))
    partition_value = unescape_name(substr(name, lit(len(_FOLDER_PREFIX) + 1)))
    source_file = when(name.startswith(_FOLDER_PREFIX), partition_value).otherwise(name)
    return source_file, regexp_extract(path, path_regex, 2)
