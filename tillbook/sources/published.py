"""Partitioned Parquet tables with atomic, manifest-based commits.

Spark's built-in overwrite swaps partitions one by one, cannot overwrite a partition with an empty result,
and deletes the old files before the new ones are in place. A job that fails midway would leave a mix of old
and new data, or lose the totals it was updating. Instead, every write goes to a new folder, and a small
manifest, committed last, lists the active segments (the output of one write for one partition)::

    data/write=<id>/kind=ytd/as_of=2020-03-10/part-*.parquet
    published/0000000007.json

Daily partitions can share one folder per month, so that rows repeated across days compress well.
The manifest then identifies each day's segment by that folder and the date::

    data/write=<id>/kind=ytd/days_of=2020-03-01#2020-03-10
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date
from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, concat_ws, expr, lit, trunc
from pyspark.sql.types import StructType

from tillbook.sources.folder import Folder
from tillbook.task_sizes import use_concurrent_writers

# A partition is identified by a tuple of its column values. These are dates, years or simple labels,
# so the partition count grows with the date range rather than the data volume.
Partition = tuple
_PARSERS_BY_TYPE = {"date": date.fromisoformat, "int": int, "string": str}
_SHARED_MONTH = "days_of"
# Each open file buffers one row group in memory.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}


class PublishedTable:
    """A snapshot of a table at the time it was opened, plus any commits made through this instance.

    Only one writer is supported at a time: a commit fails if another writer has committed in the meantime.
    Passing a ``batch_id`` makes a write idempotent: it is skipped if that or a later batch is already committed.
    A partition can have a short note, which is committed atomically with its data and expires when the data changes.
    ``shuffle`` rebalances rows into evenly sized files; disable it if each task already writes to few partitions.
    ``few_partitions`` skips the per-task sort by partition on write, which suits e.g. monthly partitioned tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        *,
        few_partitions: bool = False,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = tuple(partition_by)
        self._few_partitions = few_partitions
        self._folder = Folder(spark, path)
        self._written_here: set[str] = set()
        self._listing = self._latest_listing()
        manifest = (
            json.loads(self._folder.read_text(self._listing)) if self._listing else {}
        )
        self._version: int = manifest.get("version", 0)
        self._current: dict[str, list[str]] = manifest.get("partitions", {})
        self._notes: dict[str, str] = manifest.get("notes", {})
        self.last_batch: int = manifest.get("last_batch", -1)
        if any(
            tuple(re.findall("([^/=]+)=", key)) != self.partition_by
            for key in self._current
        ):
            raise ValueError(
                f"{self._folder.path} is not divided by {self.partition_by}; load it into a new folder"
            )

    def partitions(self) -> list[Partition]:
        """Return all committed partitions, including empty ones."""
        parsers = [
            _PARSERS_BY_TYPE[self.schema[name].dataType.simpleString()]
            for name in self.partition_by
        ]
        return sorted(
            tuple(
                parse(level.partition("=")[2])
                for parse, level in zip(parsers, key.split("/"))
            )
            for key in self._current
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in ``df``. The result is small: at most one per calendar day or month."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def subfolder(self, partition: Partition) -> str:
        """Return the Hive-style relative path of a partition."""
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def version(self, partition: Partition) -> str:
        """Return a short hash that changes whenever the partition's data may have changed."""
        return hashlib.sha256(
            json.dumps(self._current[self.subfolder(partition)]).encode()
        ).hexdigest()[:16]

    def note(self, partition: Partition) -> str | None:
        """Return the note committed with the partition's current data, if any."""
        return self._notes.get(self.subfolder(partition))

    def has_rows(self, partition: Partition) -> bool:
        """Return whether the partition has any data files."""
        return bool(self._current.get(self.subfolder(partition)))

    def file_counts(self) -> dict[Partition, int]:
        """Return the number of data files per partition."""
        segments = {
            partition: self._current[self.subfolder(partition)]
            for partition in self.partitions()
        }
        return {
            partition: sum(self._size(name)[1] for name in names)
            for partition, names in segments.items()
        }

    def sharing_files_with(self, partitions: Sequence[Partition]) -> list[Partition]:
        """Return the other partitions that share data files with ``partitions``."""
        folders = {
            part: set(map(_get_segment_folder, self._current[self.subfolder(part)]))
            for part in self.partitions()
        }
        target_folders = set().union(
            *(folders.pop(partition, ()) for partition in partitions)
        )
        return [
            partition
            for partition, partition_folders in folders.items()
            if partition_folders & target_folders
        ]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this or a later batch is already committed, so that writing it would be skipped."""
        return batch_id is not None and batch_id <= self.last_batch

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default. Other folders are pruned before file listing."""
        keys = (
            self._current
            if partitions is None
            else set(map(self.subfolder, partitions))
        )
        return self._scan(
            name for key in sorted(keys) for name in self._current.get(key, [])
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        batch_id: int | None = None,
        *,
        shuffle: bool = True,
        by_month: bool = False,
        notes: Mapping[Partition, str | None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``.

        ``by_month`` stores the days of a month in shared files; the last partition column must be the date.
        """
        if not self.has_batch(batch_id):
            truncated = {self.subfolder(partition): [] for partition in partitions}
            new_notes = dict.fromkeys(truncated) | {
                self.subfolder(part): note for part, note in (notes or {}).items()
            }
            self._publish(
                {**self._current, **truncated, **self._write(df, shuffle, by_month)},
                batch_id,
                new_notes,
            )

    def replace_all(
        self, df: DataFrame, batch_id: int | None = None, *, shuffle: bool = True
    ) -> None:
        """Overwrite the whole table with ``df``."""
        if not self.has_batch(batch_id):
            self._publish(self._write(df, shuffle), batch_id)

    def append(
        self, df: DataFrame, batch_id: int | None = None, *, shuffle: bool = True
    ) -> None:
        """Append ``df`` without rewriting existing files."""
        if not self.has_batch(batch_id):
            updated = {
                key: self._current.get(key, []) + new
                for key, new in self._write(df, shuffle).items()
            }
            self._publish({**self._current, **updated}, batch_id)

    @contextmanager
    def appending(
        self, df: DataFrame, batch_id: int | None = None, *, shuffle: bool = True
    ) -> Iterator[DataFrame]:
        """Stage an append, yield the staged rows, and commit them if the ``with`` block succeeds."""
        if self.has_batch(batch_id):
            yield self._scan([])
        else:
            staged = self._write(df, shuffle)
            yield self._scan(chain(*staged.values()))
            updated = {
                key: self._current.get(key, []) + new for key, new in staged.items()
            }
            self._publish({**self._current, **updated}, batch_id)

    def compact(
        self,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_pieces: int = 32,
    ) -> None:
        """Compact the smaller segments of each partition with over ``max_pieces`` segments, applying ``merge_fn``."""
        fragmented = (
            segments
            for segments in self._current.values()
            if len(segments) > max_pieces
        )
        if segments := list(chain(*map(self._smaller_half, fragmented))):
            self._exchange(segments, merge_fn(self._scan(segments)), shuffle=True)

    def merge_small_files(
        self, target_bytes: int, order_by: Sequence[str] = ()
    ) -> None:
        """Compact small files to about ``target_bytes``. Only segments averaging under half that per file are merged.

        Merged data compresses better, so compaction repeats until the file count cannot be reduced further.
        """
        partition_key = concat_ws(
            "/", *[concat(lit(f"{name}="), name) for name in self.partition_by]
        )
        # This salt is deterministic across task retries and distributes rows evenly, including duplicates.
        salt = F.hash("_metadata.file_path") + col("_metadata.row_index")
        while compaction_plan := self._scattered(target_bytes):
            segments, file_counts = zip(*compaction_plan.values())
            file_ranges = list(
                zip(compaction_plan, file_counts, accumulate(file_counts))
            )
            ranges_df = self.spark.createDataFrame(
                file_ranges, "_key string, _files int, _end int"
            )
            df = self._scan(chain(*segments)).withColumns(
                {"_key": partition_key, "_row": salt}
            )
            file_id = expr("int(_end - 1 - pmod(_row, _files))")
            out_df = df.join(broadcast(ranges_df), "_key").repartitionById(
                sum(file_counts), file_id
            )
            self._exchange(
                chain(*segments),
                out_df.sortWithinPartitions(*self.partition_by, *order_by),
                shuffle=False,
            )

    def drop(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions from the manifest, leaving their folders unreferenced."""
        dropped = set(map(self.subfolder, partitions)) & self._current.keys()
        if dropped:
            self._publish(
                {
                    key: names
                    for key, names in self._current.items()
                    if key not in dropped
                }
            )

    def unused_folders(self) -> list[str]:
        """List overwritten, dropped and uncommitted folders. They are safe to delete while no job is running."""
        stored = self._folder.names("data/*" + "/*=*" * len(self.partition_by))
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(set(stored) - self._in_use())
        ]

    def retired_folders(self) -> list[str]:
        """List unused folders from earlier manifests. Once readers finish, they are safe to delete even mid-write."""
        manifests = (
            json.loads(self._folder.read_text(name))
            for name in self._folder.names("published/*.json")
        )
        segments = (
            name
            for manifest in manifests
            for name in chain(*manifest["partitions"].values())
        )
        committed = {
            f"{self._folder.path}/{_get_segment_folder(name)}" for name in segments
        }
        return [folder for folder in self.unused_folders() if folder in committed]

    def remove_own_unused(self) -> None:
        """Delete unused folders and manifests written by this instance. Those from earlier runs are never deleted."""
        in_use = self._in_use()
        retained = {
            self._listing,
            *in_use,
            *("/".join(name.split("/")[:2]) for name in in_use),
        }
        for name in self._written_here - retained:
            self._folder.remove(name)
            self._written_here.remove(name)

    def _latest_listing(self) -> str | None:
        return max(self._folder.names("published/*.json"), default=None)

    def _in_use(self) -> set[str]:
        return {
            _get_segment_folder(name)
            for names in self._current.values()
            for name in names
        }

    def _size(self, piece: str) -> tuple[int, int]:
        return self._folder.size(_get_segment_folder(piece))

    def _scan(self, segments: Iterable[str]) -> DataFrame:
        unshared_folders, days_by_folder = [], {}
        for segment in segments:
            folder, _, day = segment.partition("#")
            if day:
                days_by_folder.setdefault(folder, []).append(day)
            else:
                unshared_folders.append(folder)
        scans = [self._open(unshared_folders)] if unshared_folders else []
        if days_by_folder:
            scans.append(
                self._open(days_by_folder).filter(self._on_listed_days(days_by_folder))
            )
        if not scans:
            return (
                self.spark.range(1).selectExpr(*self._casts(lambda _: "NULL")).limit(0)
            )
        return reduce(
            DataFrame.union, (scan.select(*self.schema.names) for scan in scans)
        )

    def _open(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self._folder.path}/data"
        )
        return reader.parquet(*map(self._folder.pattern, folders))

    def _on_listed_days(self, days_by_folder: Mapping[str, Sequence[str]]) -> str:
        """Build a SQL predicate selecting the given days from shared folders, which may also hold overwritten days."""
        days_by_filter: dict[str, list[str]] = {}
        for folder, days in days_by_folder.items():
            levels = (level.split("=") for level in folder.split("/")[1:-1])
            cond = " AND ".join(f"`{name}` = '{value}'" for name, value in levels)
            days_by_filter.setdefault(cond, []).extend(f"DATE '{day}'" for day in days)
        column = self.partition_by[-1]
        return " OR ".join(
            f"({cond} AND `{column}` IN ({', '.join(days)}))"
            for cond, days in days_by_filter.items()
        )

    def _smaller_half(self, segments: Sequence[str]) -> list[str]:
        """Select the smaller half of the segments, plus each subsequent one no larger than the running total.

        This limits write amplification, since large segments are rarely rewritten.
        """
        selected, total_bytes = [], 0
        for (size, _), segment in sorted(
            (self._size(segment), segment) for segment in segments
        ):
            if len(selected) > len(segments) // 2 and size > total_bytes:
                break
            selected.append(segment)
            total_bytes += size
        return selected

    def _scattered(self, target_bytes: int) -> dict[str, tuple[list[str], int]]:
        """Return the small-file segments and their target file count for each partition that needs compaction."""
        compaction_plan = {}
        for key, segments in self._current.items():
            sizes = {segment: self._size(segment) for segment in segments}
            candidates = [
                segment
                for segment, (size, num_files) in sizes.items()
                if 2 * size < num_files * target_bytes
            ]
            target_count = math.ceil(
                sum(sizes[segment][0] for segment in candidates) / target_bytes
            )
            if target_count < sum(sizes[segment][1] for segment in candidates):
                compaction_plan[key] = candidates, target_count
        return compaction_plan

    def _exchange(self, segments: Iterable[str], df: DataFrame, shuffle: bool) -> None:
        """Replace the given segments with ``df``, leaving the other segments of their partitions unchanged."""
        old, new = set(segments), self._write(df, shuffle)
        retained = {
            key: [name for name in names if name not in old]
            for key, names in self._current.items()
        }
        self._publish(
            {key: names + new.get(key, []) for key, names in retained.items()}
        )

    def _casts(self, source_expr: Callable[[str], str]) -> list[str]:
        return [
            f"CAST({source_expr(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]

    def _write(
        self, df: DataFrame, shuffle: bool, by_month: bool = False
    ) -> dict[str, list[str]]:
        df = df.selectExpr(*self._casts(lambda name: f"`{name}`"))
        levels = self.partition_by
        options = _WRITE_OPTIONS
        if by_month:
            df, levels = df.withColumn(_SHARED_MONTH, trunc(levels[-1], "month")), (
                *levels[:-1],
                _SHARED_MONTH,
            )
            # High-cardinality totals with short runs compress better without dictionary encoding.
            double_columns = (
                name for name, data_type in df.dtypes if data_type == "double"
            )
            options = options | {
                f"parquet.enable.dictionary#{name}": False for name in double_columns
            }
        if shuffle:
            df = df.hint("rebalance", *levels)
        target = f"data/write={uuid.uuid4()}"
        with (
            use_concurrent_writers(df.sparkSession)
            if by_month or self._few_partitions
            else nullcontext()
        ):
            df.write.options(**options).partitionBy(*levels).parquet(
                f"{self._folder.path}/{target}"
            )
        written = self._folder.names(target + "/*=*" * len(levels))
        self._written_here.update([target, *written])
        if by_month and written:
            return dict(
                self._shared_piece(target, partition)
                for partition in self.partitions_of(self._open(written))
            )
        return {name[len(target) + 1 :]: [name] for name in written}

    def _shared_piece(self, target: str, partition: Partition) -> tuple[str, list[str]]:
        key = self.subfolder(partition)
        day = partition[-1]
        return key, [
            "/".join(
                [
                    target,
                    *key.split("/")[:-1],
                    f"{_SHARED_MONTH}={day.replace(day=1)}#{day}",
                ]
            )
        ]

    def _publish(
        self,
        partitions: dict[str, list[str]],
        batch_id: int | None = None,
        notes: Mapping[str, str | None] | None = None,
    ) -> None:
        if self._latest_listing() != self._listing:
            raise FileExistsError(
                f"another job has changed {self._folder.path} since this one opened it"
            )
        version = self._version + 1
        last_batch = self.last_batch if batch_id is None else batch_id
        temp_name = f"published/{uuid.uuid4()}.draft"
        name = f"published/{version:010d}.json"
        retained_notes = {
            key: note
            for key, note in self._notes.items()
            if partitions.get(key) == self._current[key]
        }
        notes = {
            key: note
            for key, note in {**retained_notes, **(notes or {})}.items()
            if note is not None
        }
        manifest = {
            "version": version,
            "last_batch": last_batch,
            "partitions": partitions,
            "notes": notes,
        }
        self._folder.create_text(temp_name, json.dumps(manifest))
        self._folder.rename(temp_name, name)
        self._written_here.add(name)
        self._listing, self._version, self.last_batch, self._current = (
            name,
            version,
            last_batch,
            partitions,
        )
        self._notes = notes


def _get_segment_folder(piece: str) -> str:
    return piece.partition("#")[0]
