"""Streaming file sources that monitor a landing folder."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillbook.sources.folder import Folder, escape_glob
from tillbook.sources.published import PublishedTable
from tillbook.sources.sales_csv import SALES_FILE_GLOB, CsvLayout, read_named_files

FILES_PER_BATCH = 5000
_FILE_LIST_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files, with its landing path and trigger settings."""

    path: str
    # Files beyond this limit are deferred to the next micro-batch.
    max_files_per_batch: int = FILES_PER_BATCH
    # Trigger interval, such as "5 minutes". If unset, the job processes the available files and stops.
    interval: str | None = None

    def follow(
        self,
        spark: SparkSession,
        schema: str,
        checkpoint_location: str,
        batch_handler: Callable[[DataFrame, int], None],
        tables: Sequence[PublishedTable],
    ) -> StreamingQuery:
        """Start a stream that passes each micro-batch to ``batch_handler``, resuming from the checkpoint.

        Files that this run wrote to ``tables`` and later replaced are retained for one more batch,
        to give concurrent readers time to finish.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in tables:
                table.remove_own_unused()
            batch_handler(self._rows_of(batch_df), batch_id)

        # By default Spark ignores a file whose timestamp is a week older than the newest one it has seen.
        reader = spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=self.max_files_per_batch
        )
        stream_df = self._watch(reader, schema)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_location
        )
        return writer.trigger(**trigger).start()

    def _watch(self, reader: DataStreamReader, schema: str) -> DataFrame:
        return reader.schema(schema).parquet(
            escape_glob(self.path), recursiveFileLookup=True
        )

    def _rows_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df


@dataclass(frozen=True)
class SalesFileFeed(Feed):
    """A streaming source of sales CSV files.

    A CSV stream maps columns by position, but headers vary between files. This source therefore streams
    only the new file paths, and each micro-batch reads those files using their own headers. If a sales file
    is a folder, each part file is ingested as it appears, so the folder does not need to be complete.
    """

    layout: CsvLayout = CsvLayout()

    def _watch(self, reader: DataStreamReader, schema: str) -> DataFrame:
        file_reader = (
            reader.format("binaryFile")
            .schema(_FILE_LIST_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return file_reader.load(f"{escape_glob(self.path)}/{SALES_FILE_GLOB}").select(
            "path"
        )

    def _rows_of(self, batch_df: DataFrame) -> DataFrame:
        spark = batch_df.sparkSession
        relative_path = substr("path", lit(len(Folder(spark, self.path).path) + 2))
        names = [name for (name,) in batch_df.select(relative_path).collect()]
        return read_named_files(spark, self.path, names, self.layout)
