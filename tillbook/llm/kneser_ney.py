"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Nothing is pruned: the
model stores the exact counts of every n-gram, and probabilities are computed from them at scoring time.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from tillbook.llm.batches import (
    rebatch_by_text_size,
    flatten_with_lengths,
    use_small_batches,
)
from tillbook.llm.expressions import lottery, empty_if_null
from tillbook.llm.hash_arrays import mmap_arrays, write_arrays
from tillbook.llm.hashing import factorize_keys, extend_hash
from tillbook.llm.ngram_counts import (
    ADJUSTED,
    FOLLOWED,
    FOLLOWED_ONCE,
    OCCURRENCES,
    CountFiles,
    count_ngrams,
)
from tillbook.llm.word_codes import END, START, WordCodes, fit_word_codes
from tillbook.sources.folder import Folder
from tillbook.workspace import materialize

# Discounts for counts of 1, 2, and 3 or more, used when a corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, unigram_score double, score double, perplexity double"
_WORD_SAMPLE_BYTES = 1 << 27
_SUMMARY = "model.json"
_WORD_CODES = "word-codes.arrow"
_N_TERMS = 4
# Maps an n-gram order and its sorted keys to one row of smoothing terms per key.
_LookupFn = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KneserNeyModel:
    """A persisted model: the location of its count files and its corpus-level statistics.

    ``counts_of_counts`` holds, for each order from 1, the number of n-grams with an adjusted count of 1, 2, 3 and 4.
    """

    files: CountFiles
    codes: WordCodes
    n_tokens: int
    n_types: int
    adjusted_total: int
    counts_of_counts: list[list[int]]
    size_in_bytes: int

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for adjusted counts of 1, 2, and 3 or more."""
        counts = np.array(self.counts_of_counts[order - 1], float)
        if counts.all():
            k = np.arange(1, 4)
            estimates = (
                k
                - (k + 1)
                * counts[0]
                / (counts[0] + 2 * counts[1])
                * counts[1:]
                / counts[:-1]
            )
            if (estimates > 0).all():
                return estimates
        return np.array(FALLBACK_DISCOUNTS)


def train_model(
    docs: DataFrame,
    path: str,
    order: int = 3,
    shard_bytes: int = 10 << 20,
    fan_out: int = 512,
) -> KneserNeyModel:
    """Train on the entire ``text`` column and save the model to a new or empty folder accessible to all executors.

    The model has one shard per ``shard_bytes`` of text, which bounds task memory. Null text is treated as empty and
    duplicate rows are all counted. With empty input, the vocabulary is empty and every text has probability 1.
    """
    model_dir = Folder(docs.sparkSession, path)
    if model_dir.names("*"):
        raise FileExistsError(f"{model_dir.path} is not empty")
    model_dir.make_folder()

    use_small_batches(docs.sparkSession)
    texts = docs.select(empty_if_null("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    codes = fit_word_codes(
        texts.filter(lottery("text") < _WORD_SAMPLE_BYTES / total_bytes)
    )
    write_arrays(f"{model_dir.path}/{_WORD_CODES}", vars(codes))
    files = CountFiles(model_dir.path, order, math.ceil(total_bytes / shard_bytes))
    count_ngrams(texts, files, codes, shard_bytes, fan_out)
    summary = {
        "order": order,
        "shards": files.shards,
        **_aggregate_model_stats(docs.sparkSession, files),
    }
    model_dir.create_text(_SUMMARY, json.dumps(summary))
    return load_model(docs.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> KneserNeyModel:
    """Load a model saved by ``train_model``."""
    model_dir = Folder(spark, path)
    summary = json.loads(model_dir.read_text(_SUMMARY))
    files = CountFiles(model_dir.path, summary.pop("order"), summary.pop("shards"))
    return KneserNeyModel(
        files, WordCodes(**mmap_arrays(f"{model_dir.path}/{_WORD_CODES}")), **summary
    )


def score_documents(
    docs: DataFrame,
    model: KneserNeyModel,
    max_mapped_bytes: int = 8 << 30,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``score`` (the total log10 probability) and ``perplexity`` for each row of ``doc_id`` and ``text``.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``unigram_score`` is a baseline for comparison:
    the log10 probability under a unigram model with add-one smoothing.

    If the model fits in ``max_mapped_bytes``, every worker memory-maps all of it and nothing is shuffled. Otherwise
    n-grams are shuffled to the tasks that map their shards, and the counts are shuffled back. Scores are identical.

    Null or empty text is scored as just the end token, and out-of-vocabulary words get the probability of one extra
    vocabulary entry. Rows are scored independently, regardless of id. Other columns are ignored, and empty input
    gives empty output.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), empty_if_null("text").alias("text"))
    score_fn = (
        _score_map_side
        if model.size_in_bytes <= max_mapped_bytes
        else _score_with_shuffle
    )
    return score_fn(texts, model, chunk_bytes)


def _aggregate_model_stats(spark: SparkSession, files: CountFiles) -> dict:
    """Compute the ``KneserNeyModel`` statistics that are sums over all shards."""
    columns = (
        "order",
        "size",
        "tokens",
        "types",
        "adjusted",
        "ones",
        "twos",
        "threes",
        "fours",
    )

    def summarize_shard(order: int, shard: int) -> dict:
        table = files.open(order, shard)
        adjusted = table.rows[ADJUSTED]
        metrics = [
            table.rows[OCCURRENCES],
            adjusted > 0,
            adjusted,
            *(adjusted == count for count in range(1, 5)),
        ]
        return dict(
            zip(
                columns,
                [
                    order,
                    table.size_in_bytes,
                    *(int(table.entries @ metric) for metric in metrics),
                ],
            )
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [summarize_shard(order + 1, shard) for order in range(files.order)]
            )

    shard_stats = spark.range(files.shards).mapInArrow(
        summarize_partition, ", ".join(f"{name} long" for name in columns)
    )
    order_stats = sorted(
        shard_stats.groupBy("order")
        .agg(*[F.sum(name).alias(name) for name in columns[1:]])
        .collect()
    )
    return {
        "n_tokens": order_stats[0].tokens,
        "n_types": order_stats[0].types,
        "adjusted_total": order_stats[0].adjusted,
        "counts_of_counts": [
            [row.ones, row.twos, row.threes, row.fours] for row in order_stats
        ],
        "size_in_bytes": sum(row.size for row in order_stats),
    }


def _score_map_side(
    texts: DataFrame, model: KneserNeyModel, chunk_bytes: int
) -> DataFrame:
    def score_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = cache(partial(_ShardTerms, model))

        def lookup_terms(order: int, keys: np.ndarray) -> np.ndarray:
            terms = np.empty((len(keys), _N_TERMS))
            for shard, key_slice in model.files.split(keys):
                terms[key_slice] = open_shard(order, shard).of(keys[key_slice])
            return terms

        for chunk in rebatch_by_text_size(batches, chunk_bytes):
            stream = model.codes.encode(chunk["text"], model.files.order - 1)
            yield from _compute_scores(
                model, chunk["doc_id"], stream, lookup_terms
            ).to_batches()

    return texts.mapInArrow(score_chunks, _SCORES_SCHEMA)


def _score_with_shuffle(
    texts: DataFrame, model: KneserNeyModel, chunk_bytes: int
) -> DataFrame:
    """Score by shuffling each chunk's distinct n-grams to their shards. Chunks are materialized to keep ids stable."""

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches, chunk_bytes):
            stream = model.codes.encode(chunk["text"], model.files.order - 1)
            doc_ids = pa.ListArray.from_arrays(
                [0, len(chunk)], chunk["doc_id"].combine_chunks()
            )
            yield pa.record_batch(
                {"doc_ids": doc_ids, "stream": [stream.view(np.int64)]}
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, stream in (
            row
            for batch in batches
            for row in zip(batch["chunk"].to_pylist(), batch["stream"])
        ):
            for order, keys, _ in _distinct_ngrams(
                stream.values.to_numpy().view(np.uint64), model
            ):
                requests = [
                    {"shard": shard, "data": keys[key_slice].tobytes()}
                    for shard, key_slice in model.files.split(keys)
                ]
                yield pa.RecordBatch.from_pylist(
                    [
                        {"chunk": chunk_id, "order": order, **request}
                        for request in requests
                    ]
                )

    def serve_requests(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = _ShardTerms(model, *(value.as_py() for value in group_key))
        for batch in batches:
            keys = [
                np.frombuffer(data, np.uint64) for data in batch["data"].to_pylist()
            ]
            terms = np.split(
                shard.of(np.concatenate(keys)), np.cumsum([*map(len, keys)])[:-1]
            )
            yield batch.drop_columns("data").append_column(
                "data", pa.array([part.tobytes() for part in terms])
            )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        def lookup_terms(order: int, _keys: np.ndarray) -> np.ndarray:
            payloads = (
                responses.filter(pc.field("order") == order)
                .sort_by("shard")["data"]
                .to_pylist()
            )
            return np.frombuffer(b"".join(payloads)).reshape(-1, _N_TERMS)

        return _compute_scores(
            model,
            pc.list_flatten(chunk["doc_ids"]),
            flatten_with_lengths(chunk["stream"])[0].view(np.uint64),
            lookup_terms,
        )

    message_schema = "chunk long, order long, shard long, data binary"
    encoded = texts.mapInArrow(encode_chunks, "doc_ids array<long>, stream array<long>")
    chunks = materialize(encoded.withColumn("chunk", monotonically_increasing_id()))
    responses = (
        chunks.mapInArrow(build_requests, message_schema)
        .groupBy("order", "shard")
        .applyInArrow(serve_requests, message_schema)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(score_chunk, _SCORES_SCHEMA)
    )


def _distinct_ngrams(
    stream: np.ndarray, model: KneserNeyModel
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order, its sorted distinct keys, and the key index of the n-gram ending at each stream position."""
    keys = np.zeros_like(stream)
    for order in range(1, model.files.order + 1):
        keys = extend_hash(np.roll(keys, 1), stream)
        unique_indices, inverse = factorize_keys(keys)
        yield order, keys[unique_indices], inverse


class _ShardTerms:
    """A memory-mapped shard with smoothing terms precomputed for each distinct count vector."""

    def __init__(self, model: KneserNeyModel, order: int, shard: int):
        self._table = model.files.open(order, shard)
        counts = self._table.rows
        discounted = (
            counts[ADJUSTED]
            - np.append(0, model.discounts(order))[np.minimum(counts[ADJUSTED], 3)]
        )
        backoff_mass = (
            model.discounts(min(order + 1, model.files.order)) @ counts[FOLLOWED_ONCE:]
        )
        self._rows = np.column_stack(
            [counts[OCCURRENCES], discounted, counts[FOLLOWED], backoff_mass]
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's raw count and discounted count, plus its total count and backoff mass as a context."""
        return self._rows.take(self._table.find(keys), axis=0)


def _compute_scores(
    model: KneserNeyModel,
    doc_ids: pa.ChunkedArray,
    stream: np.ndarray,
    lookup_terms: _LookupFn,
) -> pa.Table:
    """Score documents by interpolating one n-gram order at a time, starting from the uniform distribution."""
    token_positions = np.flatnonzero(stream != START)
    n1, n2 = model.counts_of_counts[0][:2]
    total = model.adjusted_total
    backoff_mass = model.discounts(1) @ [n1, n2, model.n_types - n1 - n2]
    probability = np.full(len(token_positions), 1 / (model.n_types + 1))
    for order, keys, inverse in _distinct_ngrams(stream, model):
        raw_counts, discounted, context_totals, context_backoff = lookup_terms(
            order, keys
        ).T
        ngrams = inverse[token_positions]
        np.divide(
            discounted[ngrams] + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        if order == 1:
            unigram_counts = raw_counts[ngrams]
        if order < model.files.order:
            contexts = inverse[token_positions - 1]
            total = context_totals[contexts]
            backoff_mass = context_backoff[contexts]

    n_tokens = np.diff(np.flatnonzero(stream[token_positions] == END), prepend=-1)
    doc_offsets = np.cumsum(n_tokens) - n_tokens
    score = np.add.reduceat(np.log10(probability), doc_offsets)
    unigram_log_probs = np.log10(
        (unigram_counts + 1) / (model.n_tokens + model.n_types + 1)
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
            "unigram_score": np.add.reduceat(unigram_log_probs, doc_offsets),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
    )
