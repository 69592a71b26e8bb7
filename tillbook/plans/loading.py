"""Load raw text rows into the typed sales table and quarantine invalid records."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when

from tillbook.functions.amounts import sum_columns
from tillbook.functions.dates import month_label
from tillbook.functions.file_names import file_year
from tillbook.functions.periods import Period
from tillbook.operators.csv_lines import validate_lines
from tillbook.operators.typed import prepare_rows_for_load, get_rejected_rows
from tillbook.schema import DATE_COLUMN, MEASURES
from tillbook.sources.published import PublishedTable
from tillbook.sources.stores import rejected_sales_store, typed_sales_store
from tillbook.task_sizes import small_tasks
from tillbook.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``stored_rows`` excludes rows with invalid dates but includes those with invalid numbers."""

    stored_rows: int
    bad_date_rows: int
    bad_number_rows: int


def load_typed_sales(raw: DataFrame, folder: str) -> LoadReport:
    """Overwrite the typed sales table and its quarantine table from raw text rows."""
    sales_table = typed_sales_store(raw.sparkSession, folder)
    quarantine = rejected_sales_store(raw.sparkSession, folder)
    with small_tasks(raw.sparkSession):
        quarantine.replace_all(get_rejected_rows(raw), shuffle=False)
        sales_table.replace_all(prepare_rows_for_load(raw), shuffle=False)
    reject_counts = [
        count_if(col("reason") == reason) for reason in ("bad_date", "bad_number")
    ]
    report = LoadReport(
        sales_table.read().count(), *quarantine.read().agg(*reject_counts).first()
    )
    log.info("typed sales in %s: %s", folder, report)
    return report


def append_sales(
    raw: DataFrame,
    sales_table: PublishedTable,
    quarantine: PublishedTable,
    batch_id: int,
) -> None:
    """Append raw text rows to the typed sales and quarantine tables. Idempotent per ``batch_id``."""
    quarantine.append(get_rejected_rows(raw), batch_id, shuffle=False)
    sales_table.append(prepare_rows_for_load(raw), batch_id, shuffle=False)
    quarantine.compact()
    sales_table.compact()


def compact_sales(
    spark: SparkSession, folder: str, target_bytes: int = 128 << 20
) -> DataFrame:
    """Compact small files in the typed sales table and return row counts, totals and file counts per month.

    Rows are unchanged, months without small files are skipped, and an interrupted run leaves the table as it was.
    """
    table = typed_sales_store(spark, folder)
    month = month_label("sale_month").alias("month")
    files_before = table.file_counts()
    table.merge_small_files(target_bytes, order_by=[DATE_COLUMN])
    counts = [
        (partition[1], files_before[partition], files_after)
        for partition, files_after in table.file_counts().items()
    ]
    file_counts = spark.createDataFrame(
        counts, "sale_month date, files_before long, files_after long"
    )
    totals = (
        table.read()
        .groupBy("sale_month")
        .agg(count("*").alias("row_count"), *sum_columns(MEASURES))
    )
    return totals.join(broadcast(file_counts), "sale_month").select(
        month, *totals.columns[1:], *file_counts.columns[1:]
    )


def read_typed_sales(
    spark: SparkSession, folder: str, periods: Iterable[Period]
) -> DataFrame:
    """Read the typed sales table, pruning partitions to the years that overlap ``periods``."""
    years = {
        year
        for period in periods
        for year in range(period.first.year, period.last.year + 1)
    }
    table = typed_sales_store(spark, folder)
    return table.read(
        (year, month) for year, month in table.partitions() if year in years
    )


def loaded_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each source file: rows loaded, their date range and totals, and rows quarantined for invalid dates."""
    loaded = typed_sales_store(spark, folder).read()
    rejected = (
        rejected_sales_store(spark, folder).read([("bad_date",)]).select("source_file")
    )
    return (
        loaded.unionByName(rejected, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count(DATE_COLUMN).alias("loaded_rows"),
            count_if(col(DATE_COLUMN).isNull()).alias("quarantined_rows"),
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            *sum_columns(MEASURES),
        )
    )


def rejected_lines_store(spark: SparkSession, folder: str) -> PublishedTable:
    """Return the table of rejected CSV lines, stored verbatim with file name, line number and reason."""
    schema = "file_name string, line_no bigint, reason string, line_text string"
    return PublishedTable(spark, f"{folder}/rejected_lines", schema, ("reason",))


def load_csv_lines(lines: DataFrame, folder: str) -> PublishedTable:
    """Route each data line of the sales files to the typed table or the quarantine; return the quarantine table."""
    parsed = validate_lines(lines.filter(file_year("file_name").isNotNull()))
    validated = materialize(
        parsed.withColumn(
            "line_text", when(col("reason").isNotNull(), col("line_text"))
        )
    )
    quarantine = rejected_lines_store(lines.sparkSession, folder)
    quarantine.replace_all(validated.filter(col("reason").isNotNull()), shuffle=False)
    accepted = validated.filter(col("reason").isNull()).withColumnRenamed(
        "file_name", "source_file"
    )
    typed_sales_store(lines.sparkSession, folder).replace_all(
        prepare_rows_for_load(accepted), shuffle=False
    )
    return quarantine
