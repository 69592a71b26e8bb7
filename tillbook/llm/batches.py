"""Helpers for sizing and rebatching a task's Arrow record batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Spark's 64 MiB default suits narrow rows. With full documents, both the JVM and each worker retain several
    times that much memory long after the task ends.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys. The keys must not be null."""
    is_group_start = np.arange(table.num_rows) == 0
    for key in keys:
        is_group_start[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group is split. Buffers one batch and one group at a time."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = find_group_starts(table, keys)[-1]
        if last_group_start:
            yield table[:last_group_start]
        pending = table[last_group_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch into tables, ending each once its total ``text`` reaches ``target_bytes``. ``text`` must not be null."""
    pending: list[pa.RecordBatch] = []
    remaining_bytes = target_bytes
    for batch in batches:
        while len(batch):
            # Add a per-row overhead so that empty strings cannot produce an unbounded batch.
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 16
            )
            n_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            batch = batch[n_rows:]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.Table.from_batches(pending)


def flatten_with_lengths(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
