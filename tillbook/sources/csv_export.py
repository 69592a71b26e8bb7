"""Export tables as sales CSV files that ``sales_csv`` can read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, lit, trim, when

from tillbook.functions.csv_fields import is_blank
from tillbook.operators.csv_lines import extract_file_headers
from tillbook.operators.joins import prepare_lookup
from tillbook.operators.skew import gather, is_poorly_clustered
from tillbook.schema import FIELDS
from tillbook.sources.sales_csv import CsvLayout
from tillbook.task_sizes import small_tasks

LINES_PER_PART = 100_000
# Layout of the files written by ``write_sales_files``.
EXPORT_LAYOUT = CsvLayout(same_header=True, multi_line=True)
# Layout of the files written by ``write_lines_as_files``, where a carriage return is data, not a line separator.
LINES_LAYOUT = CsvLayout(line_end="\n")
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_sales_files(
    raw_sales: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write raw sales rows to a new folder as CSV, partitioned by ``source_file``.

    A ``compression`` codec such as ``gzip`` makes the part files much smaller and needs no reader changes.
    Rows are shuffled only if the input is poorly clustered by source file.
    """
    with small_tasks(raw_sales.sparkSession):
        df = raw_sales.select("source_file", *FIELDS)
        if is_poorly_clustered(df, ["source_file"]):
            df = gather(df, ["source_file"])
        writer = df.write.options(
            header=True,
            maxRecordsPerFile=LINES_PER_PART,
            **_PRESERVE_WHITESPACE_OPTIONS,
        )
        writer.partitionBy("source_file").csv(path, compression=compression)


def write_lines_as_files(
    lines: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Reassemble numbered lines (``file_name, line_no, line_text``) into files in a new folder.

    Large files are split into part files that are written in parallel, each with a copy of the header.
    """
    lines_with_part = lines.select(
        "file_name",
        floor(col("line_no") / lines_per_part).alias("part"),
        "line_no",
        "line_text",
    )
    is_non_empty = trim("line_text") != ""
    parts = lines_with_part.groupBy("file_name", "part").agg(
        F.min("line_no").alias("first_line_no")
    )
    headers = (
        parts.join(
            prepare_lookup(extract_file_headers(lines).drop("names")), "file_name"
        )
        .withColumnsRenamed({"header_line_no": "line_no", "header": "line_text"})
        .filter((col("first_line_no") > col("line_no")) | ~is_non_empty)
    )
    # Readers skip whitespace-only lines, so quote them to preserve them as single-field rows.
    text = col("line_text")
    output_text = when(is_blank(text), concat(lit('"'), text, lit('"'))).otherwise(text)
    (
        lines_with_part.filter(is_non_empty)
        .union(headers.select(*lines_with_part.columns))
        .withColumn("line_text", output_text)
        .withColumnRenamed("file_name", "source_file")
        .repartition("source_file", "part")
        .sortWithinPartitions("source_file", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("source_file", "part")
        .text(path)
    )
