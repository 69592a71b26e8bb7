"""Count all n-grams in a corpus, using one shuffle per order.

The highest-order n-grams are counted directly from the texts. Each shard is written out and emits the statistics
that Kneser-Ney smoothing needs at the next lower order: how many distinct words precede each shorter n-gram, and
how often it occurs as a context. Shards are range-partitioned on the hash of the full n-gram and every task
pre-aggregates before the shuffle, so frequent words and phrases do not cause skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from tillbook.llm.batches import rebatch_by_text_size
from tillbook.llm.hash_arrays import HashArray, write_hash_array
from tillbook.llm.hashing import factorize_keys, hash_sequences, argsort_keys
from tillbook.llm.word_codes import RANK_LIMIT, START, WordCodes

# Indices of the counts stored per n-gram. OCCURRENCES is stored for unigrams only. ADJUSTED is the raw count at the
# highest order, and the number of distinct preceding words at lower orders. The other four describe the n-gram as a
# context: the sum of its extensions' adjusted counts, and how many of those counts are 1, 2, and 3 or more.
OCCURRENCES, ADJUSTED, FOLLOWED, FOLLOWED_ONCE, FOLLOWED_TWICE, FOLLOWED_MORE = range(6)

_PAYLOAD_SCHEMA = "shard int, as_context boolean, columns array<array<binary>>"
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class CountFiles:
    """File layout of the n-gram counts: one hash array per order and shard."""

    folder: str
    order: int
    shards: int

    def location(self, order: int, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/{order}-grams-{shard:06d}.arrow"

    def open(self, order: int, shard: int) -> HashArray:
        """Memory-map a shard."""
        return HashArray(self.location(order, shard))

    def split(
        self, sorted_keys: np.ndarray, stride: int = 1
    ) -> Iterator[tuple[int, slice]]:
        """Yield the first shard and key slice of each non-empty group of ``stride`` consecutive shards."""
        group_ids = (sorted_keys >> 1) // ((1 << 63) // self.shards + 1) // stride
        bounds = (
            [0, *(np.flatnonzero(np.diff(group_ids)) + 1), len(group_ids)]
            if len(group_ids)
            else []
        )
        return (
            (int(group_ids[start]) * stride, slice(start, end))
            for start, end in pairwise(bounds)
        )


@dataclass(frozen=True)
class _Tally:
    """Distinct n-grams sorted by ``keys``, with one column per n-gram in ``words`` and ``counts``."""

    keys: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, counts: Iterable[np.ndarray | None]) -> "_Tally":
        """Sum the counts by n-gram; a ``None`` entry counts each occurrence as 1."""
        keys = hash_sequences(words)
        unique_indices, inverse = factorize_keys(keys)
        sums = [
            np.bincount(inverse, column, len(unique_indices)).astype(np.int64)
            for column in counts
        ]
        return cls(
            keys[unique_indices], words.take(unique_indices, axis=1), np.array(sums)
        )


def count_ngrams(
    texts: DataFrame,
    files: CountFiles,
    codes: WordCodes,
    chunk_bytes: int,
    fan_out: int,
) -> None:
    """Count the n-grams in the ``text`` column, which must be non-null, and write every shard of ``files``.

    Counts are shuffled as compressed payloads. With more than ``fan_out`` shards the payloads would be too small,
    so they are first sent to groups of shards, then aggregated and repartitioned more finely.
    """
    strides = [1]
    while strides[0] * fan_out < files.shards:
        strides.insert(0, strides[0] * fan_out)

    def count_chunk(chunk: pa.Table) -> pa.RecordBatch:
        tally = _Tally.of(
            _extract_ngrams(codes.encode(chunk["text"], files.order - 1), files.order),
            [None],
        )
        return _payloads_to_table(
            _encode_payloads(tally, False, files, strides[0])
        ).to_batches()[0]

    payloads = texts.mapInArrow(
        lambda batches: map(count_chunk, rebatch_by_text_size(batches, chunk_bytes)),
        _PAYLOAD_SCHEMA,
    )
    for order in range(files.order, 0, -1):
        for stride in strides[1:]:
            payloads = _reshuffle_payloads(payloads, files, order, stride)
        payloads = _write_order_shards(payloads, files, order, strides[0])
    payloads.write.format("noop").mode("append").save()


def _extract_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return one column per token, holding the words of the n-gram that ends at that token."""
    return sliding_window_view(tokens, order).T.compress(
        tokens[order - 1 :] != START, axis=1
    )


def _group_by_shard(payloads: DataFrame, files: CountFiles) -> GroupedData:
    """Group by shard, assigning shards to tasks round-robin. Hash partitioning would distribute them unevenly."""
    return payloads.repartitionById(
        min(files.shards, _MAX_TASKS), col("shard")
    ).groupBy("shard")


def _reshuffle_payloads(
    payloads: DataFrame, files: CountFiles, order: int, stride: int
) -> DataFrame:
    def merge_and_split(payload_table: pa.Table) -> pa.Table:
        tallies = (
            (_merge_payloads(payload_table, files, order, as_context), as_context)
            for as_context in (False, True)
        )
        return _payloads_to_table(
            [
                payload
                for tally, is_context in tallies
                for payload in _encode_payloads(tally, is_context, files, stride)
            ]
        )

    return _group_by_shard(payloads, files).applyInArrow(
        merge_and_split, _PAYLOAD_SCHEMA
    )


def _write_order_shards(
    payloads: DataFrame, files: CountFiles, order: int, stride: int
) -> DataFrame:
    """Write all shards of one order, including empty ones, and return the payloads for the next lower order."""

    def process_shard(payload_table: pa.Table) -> pa.Table:
        ngrams = _merge_payloads(payload_table, files, order, as_context=False)
        path = files.location(order, payload_table["shard"][0].as_py())
        _write_shard(
            path, ngrams, _merge_payloads(payload_table, files, order, as_context=True)
        )
        if order == 1:
            return _payloads_to_table([])
        occurrences = ngrams.counts[0]
        adjusted = ngrams.counts[-1]
        suffix_payloads = _encode_payloads(
            _Tally.of(ngrams.words[1:], [occurrences, None]), False, files, stride
        )
        contexts = _Tally.of(
            ngrams.words[:-1], [adjusted, adjusted == 1, adjusted == 2, adjusted > 2]
        )
        return _payloads_to_table(
            suffix_payloads + _encode_payloads(contexts, True, files, stride)
        )

    all_shards = payloads.sparkSession.range(files.shards).select(
        col("id").cast("int").alias("shard")
    )
    by_shard = _group_by_shard(
        payloads.unionByName(all_shards, allowMissingColumns=True), files
    )
    return by_shard.applyInArrow(process_shard, _PAYLOAD_SCHEMA)


def _write_shard(path: str, ngrams: _Tally, contexts: _Tally) -> None:
    is_unigram = len(ngrams.words) == 1
    keys = np.concatenate([ngrams.keys, contexts.keys])
    unique_indices, inverse = factorize_keys(keys)
    counts = np.zeros((FOLLOWED_MORE + 1, len(unique_indices)), np.int64)
    counts[OCCURRENCES, inverse[: len(ngrams.keys)]] = ngrams.counts[0] * is_unigram
    counts[ADJUSTED, inverse[: len(ngrams.keys)]] = ngrams.counts[-1]
    counts[FOLLOWED:, inverse[len(ngrams.keys) :]] = contexts.counts
    write_hash_array(path, keys[unique_indices], counts, whole_keys=is_unigram)


def _encode_payloads(
    tally: _Tally, as_context: bool, files: CountFiles, stride: int
) -> list[dict]:
    """Encode one compressed payload per group of ``stride`` shards, routed to an arbitrary shard in that group."""
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for first_shard, key_slice in files.split(tally.keys, stride):
        columns = _encode_columns(tally.words[:, key_slice], tally.counts[:, key_slice])
        compressed = [
            [compressor.compress(plane) for plane in _to_byte_planes(column)]
            for column in columns
        ]
        shard = first_shard + int(tally.keys[key_slice].sum()) % stride
        payloads.append(
            {"shard": shard, "as_context": as_context, "columns": compressed}
        )
    return payloads


def _merge_payloads(
    payload_table: pa.Table, files: CountFiles, order: int, as_context: bool
) -> _Tally:
    """Decode and sum the payloads matching ``as_context``. At the highest order, adjusted counts equal raw counts."""
    n_counts = 4 if as_context else 1 if order == files.order else 2
    decompressor = zstandard.ZstdDecompressor()
    words = [np.empty((order, 0), np.uint64)]
    counts = [np.empty((n_counts, 0), np.uint8)]
    for compressed in payload_table["columns"].filter(
        pc.equal(payload_table["as_context"], as_context)
    ):
        hashed_words, *columns = (
            _from_byte_planes(list(map(decompressor.decompress, planes)))
            for planes in compressed.as_py()
        )
        words.append(_decode_words(hashed_words, columns[:order]))
        counts.append(np.array(columns[order:]))
    words = np.concatenate(words, axis=1)
    return _Tally.of(words, np.concatenate(counts, axis=1))


def _encode_columns(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Encode n-grams as one column of hashed words, followed by the rank columns and the count columns.

    N-grams are sorted by their first two ranks. The first rank is delta-encoded throughout, and the second within
    each run of equal first ranks.
    """
    ranks = np.minimum(words, RANK_LIMIT)
    sort_indices = argsort_keys(ranks[0] << 43 | ranks[:2][-1] << 22)
    ranks = ranks.astype(np.int32).take(sort_indices, axis=1)
    rows, cols = np.nonzero(ranks == RANK_LIMIT)
    ranks[0, 1:] -= ranks[0, :-1]
    ranks[1:2, 1:] -= ranks[1:2, :-1] * (ranks[0, 1:] == 0)
    return [words[rows, sort_indices[cols]], *ranks, *counts.take(sort_indices, axis=1)]


def _decode_words(hashed_words: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Reconstruct the words encoded by ``_encode_columns``."""
    words = np.array(ranks, np.uint64)
    prefix_sums = np.cumsum(words[1:2], axis=1)
    words[1:2] = prefix_sums - np.maximum.accumulate(
        (prefix_sums - words[1:2]) * (words[0] > 0), axis=1
    )
    words[0] = np.cumsum(words[0])
    words[words == RANK_LIMIT] = hashed_words
    return words


def _to_byte_planes(column: np.ndarray) -> list[bytes]:
    """Split values into as many byte planes as needed, least significant first. Planes compress better separately."""
    n_bytes = max((int(column.max(initial=0)).bit_length() + 7) // 8, 1)
    return [(column >> 8 * byte).astype(np.uint8).tobytes() for byte in range(n_bytes)]


def _from_byte_planes(planes: list[bytes]) -> np.ndarray:
    dtype = np.min_scalar_type(256 ** len(planes) - 1)
    return sum(
        np.frombuffer(plane, np.uint8).astype(dtype) << 8 * byte
        for byte, plane in enumerate(planes)
    )


def _payloads_to_table(payloads: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "as_context": pa.bool_(),
            "columns": pa.list_(pa.list_(pa.binary())),
        }
    )
    return pa.Table.from_pylist(payloads, schema)
