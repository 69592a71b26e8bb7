"""Resolve the sales fields of CSV files by header name.

Spark binds the columns of all files in a scan by position. Both classes here read a list of files into
``path``, ``landed_at`` and the sales fields, regardless of column order.
"""

import io
from collections.abc import Iterator
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.functions.csv_fields import is_blank, find_column_index, split_fields
from tillbook.operators.joins import hint_by_size
from tillbook.schema import FIELDS, ddl
from tillbook.sources.arrow_paths import arrow_path, arrow_reaches
from tillbook.sources.folder import Folder
from tillbook.workspace import materialize

_FIRST_LINES_SCHEMA = "path string, line string"


def line_reader(spark: SparkSession, line_end: str | None) -> DataFrameReader:
    """Create a recursive reader for sales files and their part files."""
    reader = spark.read.option("recursiveFileLookup", True)
    return reader.option("lineSep", line_end) if line_end else reader


def first_lines(
    spark: SparkSession, folder: Folder, files: list[str], line_end: str | None
) -> DataFrame:
    """Return each file's ``path`` and its first non-blank ``line``.

    Tasks open the files with Arrow and stop reading at that line. If Arrow does not support the filesystem,
    Spark falls back to scanning the first split of every file.
    """
    if not arrow_reaches(folder.path):
        return _get_first_line_per_file(_read_first_split_lines(spark, files, line_end))

    def read_first_line(uri: str) -> str | None:
        filesystem, path = arrow_path(unquote(uri))
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace", line_end
        ) as lines:
            return next(
                (
                    line.removesuffix(line_end or "\n")
                    for line in lines
                    if max(line) > " "
                ),
                None,
            )

    def append_first_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "line",
                pa.array(map(read_first_line, batch["path"].to_pylist()), pa.string()),
            )

    paths_df = spark.read.load(
        files, "binaryFile", recursiveFileLookup=True
    ).selectExpr("_metadata.file_path AS path")
    return (
        paths_df.coalesce(spark.sparkContext.defaultParallelism)
        .mapInArrow(append_first_lines, _FIRST_LINES_SCHEMA)
        .dropna()
    )


class CommonHeaderReader:
    """Uses one file's header as the schema and lets Spark validate all other headers against it on read."""

    def __init__(
        self,
        spark: SparkSession,
        first_file: str | None,
        all_files: list[str],
        line_end: str | None,
    ):
        """Read the header of ``first_file``. ``all_files`` are listed only if it is empty or not given."""
        first_header = first_file and _read_sample_header(spark, [first_file], line_end)
        self._names = (
            first_header or _read_sample_header(spark, all_files, line_end) or FIELDS
        )

    def read(self, reader: DataFrameReader, files: list[str]) -> DataFrame:
        """Read the rows of ``files``. A mismatched header fails the read."""
        schema = StructType([StructField(name, StringType()) for name in self._names])
        missing_columns = {
            name: lit(None).cast("string") for name in FIELDS if name not in self._names
        }
        return _with_file_metadata(
            reader.csv(files, schema=schema, enforceSchema=False)
        ).withColumns(missing_columns)


class PerFileHeaderReader:
    """Reads files with mixed layouts in one positional scan, then maps columns to fields by each file's header.

    A field's candidate positions (``_places``) are its column indexes across all files, with -1 for missing.
    Only a field with several candidates needs a per-file lookup; if all headers match, the join is skipped.
    """

    def __init__(self, header_lines: DataFrame):
        """Build the column mapping from the ``first_lines`` of all files that will be read."""
        headers_df = materialize(
            header_lines.select("path", split_fields(col("line")).alias("names"))
        )
        header_summary = headers_df.agg(
            max_by("names", size("names")).alias("widest"),
            *[
                collect_set(find_column_index(name, "names")).alias(name)
                for name in FIELDS
            ],
        ).first()
        # Spark warns about every header that differs from the schema, so keep the original names where possible.
        widest_header = header_summary["widest"] or [""]
        self._slots = [
            n if n in FIELDS and widest_header.index(n) == i else f"_c{i}"
            for i, n in enumerate(widest_header)
        ]
        self._places = {name: sorted(header_summary[name]) or [-1] for name in FIELDS}
        selector_columns = [
            self._choice(name) for name in FIELDS if len(self._places[name]) > 1
        ]
        self._per_file = (
            hint_by_size(headers_df.select("path", *selector_columns))
            if selector_columns
            else None
        )

    def read(self, reader: DataFrameReader, files: list[str]) -> DataFrame:
        """Read the rows of ``files``, whose headers must have been passed to the constructor."""
        rows = _with_file_metadata(reader.csv(files, schema=ddl(self._slots, "string")))
        if self._per_file is not None:
            rows = rows.join(self._per_file, "path")
        return rows.selectExpr(
            "path", "landed_at", *[f"{self._pick(name)} AS `{name}`" for name in FIELDS]
        )

    def _choice(self, name: str) -> Column:
        """Return the 1-based index of the candidate position that a header uses for this field."""
        candidate_index = array_position(
            lit(self._places[name]), find_column_index(name, "names")
        )
        return candidate_index.cast("int").alias(f"{name}_choice")

    def _pick(self, name: str) -> str:
        source_exprs = [
            f"`{self._slots[i]}`" if i >= 0 else "string(NULL)"
            for i in self._places[name]
        ]
        return (
            f"elt({name}_choice, {', '.join(source_exprs)})"
            if len(source_exprs) > 1
            else source_exprs[0]
        )


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    """Add each row's source file path and its modification time in the session time zone."""
    landed_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return rows.withColumns(
        {"path": col("_metadata.file_path"), "landed_at": landed_at}
    )


def _read_first_split_lines(
    spark: SparkSession, files: list[str], line_end: str | None
) -> DataFrame:
    """Read the non-blank lines of each file's first split, which contains the header."""
    lines_df = _with_file_metadata(line_reader(spark, line_end).text(files))
    return lines_df.filter(
        (col("_metadata.file_block_start") == 0) & ~is_blank(col("value"))
    )


def _read_sample_header(
    spark: SparkSession, files: list[str], line_end: str | None
) -> list[str] | None:
    header_row = (
        _read_first_split_lines(spark, files, line_end)
        .select(split_fields(col("value")))
        .first()
    )
    return header_row and header_row[0]


def _get_first_line_per_file(lines_df: DataFrame) -> DataFrame:
    # A line with no sales field name is equivalent to an empty header. Blanking such lines collapses a
    # file's data rows into one group, which avoids sorting them to find the first line.
    line = col("value")
    contains_field_name = reduce(or_, (line.contains(name) for name in FIELDS))
    return (
        lines_df.withColumn("read_order", monotonically_increasing_id())
        .groupBy("path", when(contains_field_name, line).otherwise("").alias("line"))
        .agg(F.min("read_order").alias("read_order"))
        .groupBy("path")
        .agg(min_by("line", "read_order").alias("line"))
    )
