"""Mix corpus sources according to target weights, in fixed-size blocks of words or tokens.

Each source's documents are concatenated and split into numbered blocks. Every output shard samples how many of its
slots go to each source. A source's blocks are sampled in the order of a pseudorandom permutation, reshuffled each
epoch, and slots are joined to blocks on the block number. Planning shuffles only document sizes, never the text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.batches import concat_ranges
from tillbook.llm.hashing import extend_hash
from tillbook.llm.spans import (
    TEXT_KEY,
    MAX_ROWS_PER_KEY,
    document_sizes,
    salt_skewed_keys,
    text_key,
    with_span_text,
)
from tillbook.llm.units import WORDS, Unit
from tillbook.operators.joins import hint_by_size, null_safe_join
from tillbook.operators.ordering import with_exclusive_prefix_sums
from tillbook.workspace import materialize

# Uniquely identifies a row, even among duplicates: ``offset`` is the position of its first word within its source.
_ROW_KEY = ("source", *TEXT_KEY, "offset")
_SHARDS_PER_TASK = 64


@dataclass(frozen=True)
class Mix:
    """A plan for mixing sources.

    ``sources`` has ``source``, ``source_size``, ``weight`` and ``target``. ``documents`` has one row per input
    row. ``spans`` describes the output: each ``shard`` and ``slot`` maps to a ``block`` of a ``source``, and each
    row places the span (``start``, ``length``) of ``doc_id`` at ``position`` within that block. Sizes and
    positions are measured in ``unit``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame
    unit: Unit

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with its ``source``, ``epoch``, ``block`` and content.

        ``pieces`` lists, in order, the text or tokens read from ``docs`` for each of the block's ``doc_ids``.
        """
        slot_columns = ["shard", "slot", "source", "epoch", "block"]
        spans = self.spans.select(
            struct(*slot_columns).alias("place"),
            "position",
            *TEXT_KEY,
            "size",
            "start",
            "length",
        )
        texts = docs.select("doc_id", col(self.unit.column).alias("piece"))
        spans_with_text = with_span_text(
            spans, texts, unit=replace(self.unit, column="piece")
        )
        sorted_pieces = sort_array(collect_list(struct("position", "doc_id", "piece")))
        pieces_by_slot = spans_with_text.groupBy("place").agg(
            sorted_pieces.alias("parts")
        )
        return pieces_by_slot.select(
            "place.*",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.piece").alias("pieces"),
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and sampled size (``taken``), with its ``source_size`` and ``target``."""
        sampled_sizes = self.spans.groupBy(*_ROW_KEY).agg(
            F.sum("length").alias("taken")
        )
        joined = null_safe_join(
            null_safe_join(self.documents, sampled_sizes, _ROW_KEY, "left"),
            hint_by_size(self.sources),
            ["source"],
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def apply_to(
        self, docs: DataFrame, copies_at_once: int = MAX_ROWS_PER_KEY
    ) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, keeping only the sampled text.

        Rows with the same source, id and text are duplicates, and an arbitrary one supplies the other columns.
        Keys with more than ``copies_at_once`` duplicates are salted to spread them across tasks.
        """
        sampled = self.spans.groupBy(*_ROW_KEY, "size", "epoch").agg(
            sort_array(collect_list(struct("start", "length"))).alias("spans"),
            F.sum("length").alias("taken"),
        )
        join_key = struct("source", *text_key(self.unit))
        normalized_docs = docs.withColumn(self.unit.column, self.unit.content())
        keyed_docs = normalized_docs.select(
            join_key.alias("key"), struct("*").alias("row")
        ).dropDuplicates(["key"])
        full_text = col("row")[self.unit.column]
        sampled_text = when(expr("taken = size"), full_text).otherwise(
            self.unit.join(self.unit.cut(full_text, col("spans")))
        )
        keyed_samples, keyed_docs = salt_skewed_keys(
            sampled.withColumn("key", struct("source", *TEXT_KEY)),
            keyed_docs,
            copies_at_once,
        )
        joined = keyed_samples.join(keyed_docs.hint("merge"), "key")
        return joined.select(
            col("row").withField(self.unit.column, sampled_text).alias("row")
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
    sources_per_draw: int = 4096,
    unit: Unit = WORDS,
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) sized at ``share`` times their total word count.

    ``weights`` has one ``weight`` per ``source``; sources without one are not sampled. No word is sampled more than
    ``max_epochs`` times, and each source contributes its target rounded to the nearest word. Only a source's last
    block in each epoch and its last sampled block may be partial. Sources are sampled in groups of about
    ``sources_per_draw``, each filling its own part of every shard, so task memory does not depend on the number of
    sources. The result is deterministic for the same rows and seed. If ``unit`` is ``Tokens``, its column replaces
    ``text`` and all sizes are measured in tokens.

    Null sources and ids are treated as ordinary values. Null and blank texts have size 0 and contribute nothing;
    long texts span multiple blocks. Duplicate rows count as separate documents. Other columns are ignored, and
    empty input produces empty output.
    """
    doc_sizes = materialize(document_sizes(docs, "source", unit=unit))
    shuffle_order = [xxhash64(lit(seed), *TEXT_KEY), *map(col, TEXT_KEY)]
    documents = materialize(
        with_exclusive_prefix_sums(
            doc_sizes, ["source"], shuffle_order, {"offset": col("size")}
        )
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(
        source_sizes,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = allocate_source_targets(
        weighted.withColumn("weight", greatest("weight", lit(0.0))), share, max_epochs
    )

    # Force a sort-merge join: Spark would estimate the slots' size from their few input rows and broadcast them.
    slots = _draw_slots(
        sources, block_words, shard_blocks, seed, sources_per_draw
    ).hint("merge")
    spans = null_safe_join(
        slots, _split_into_blocks(documents, block_words), ["source", "block"]
    )
    length = least("length", col("block_length") - col("position"))
    return Mix(
        sources,
        documents,
        spans.withColumn("length", length).filter("length > 0").drop("block_length"),
        unit,
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_exclusive_prefix_sums(
        sources, [], [asc_nulls_last("source")], {"rank": lit(1)}
    )
    return ranked.select(
        "source",
        lit(list(weight_cycle))[pmod("rank", len(weight_cycle)).cast("int")].alias(
            "weight"
        ),
    )


def allocate_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``: a word budget proportional to ``weight``, capped at ``max_epochs`` times ``source_size``.

    The excess from capped sources is redistributed among the others until no more sources reach their cap.
    """
    sources = materialize(sources)
    weight = col("weight")
    cap = col("source_size") * max_epochs
    rate, n_capped = 0.0, -1
    while True:
        is_capped = weight * rate > cap
        remaining = F.sum("source_size") * share - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        new_n_capped, new_rate = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_n_capped <= n_capped or new_rate is None:
            return sources.withColumn(
                "target", least(weight * rate, cap).cast("double")
            )
        rate, n_capped = new_rate, new_n_capped


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range
    (Black and Rogaway 2002), so the permutation is never materialized.
    """
    permuted = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(6):
            left, right = (
                right,
                left ^ extend_hash(keys[pending], right * 8 + round_index) & mask,
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted.astype(np.int64)


def shard_counts(
    quotas: np.ndarray, shard: int, n_shards: int, seed: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts for one shard, and their totals over all preceding shards.

    The shard range is repeatedly bisected. The first half takes a multinomial sample of the range's quotas and
    the second takes the remainder, so quotas are met exactly without any coordination between shards.
    """
    total = int(quotas.sum())
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([*seed, low, high])
        sampled = np.zeros_like(quotas)
        while (
            n_missing := total * middle // n_shards
            - total * low // n_shards
            - sampled.sum()
        ):
            remaining = quotas - sampled
            sampled += np.minimum(
                rng.multinomial(n_missing, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, quotas = middle, sampled
        else:
            low = middle
            quotas = quotas - sampled
            offsets = offsets + sampled
    return quotas, offsets


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per block it overlaps."""
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    blocks = expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_words)
    pieces = documents.filter("size > 0").withColumn("block", explode(blocks))
    return pieces.withColumns(
        {
            "position": start - block_start,
            "start": start - doc_start,
            "length": end - start,
        }
    )


def _draw_slots(
    sources: DataFrame,
    block_words: int,
    shard_blocks: int,
    seed: int,
    sources_per_draw: int,
) -> DataFrame:
    """Assign each slot of each shard a ``source``, ``epoch``, ``block`` and the ``block_length`` to read from it."""
    blocks_per_epoch = f"((source_size + {block_words - 1}) DIV {block_words})"
    remainder_blocks = f"((words % source_size + {block_words - 1}) DIV {block_words})"
    quota = expr(
        f"(words DIV source_size) * {blocks_per_epoch} + {remainder_blocks} AS quota"
    )
    targets = sources.withColumn("words", F.round("target").cast("long")).filter(
        "words > 0"
    )
    quotas = targets.select(
        "source",
        "source_size",
        "words",
        quota,
        xxhash64(lit(seed), "source").alias("key"),
    )
    n_sources, n_blocks = quotas.agg(count("*"), F.sum("quota")).first()
    n_groups = math.ceil((n_sources or 1) / sources_per_draw)
    n_shards = math.ceil((n_blocks or 1) / shard_blocks)

    def sample_shard(members: pa.StructArray, group: int, shard: int) -> pa.RecordBatch:
        counts, offsets = shard_counts(
            members.field("quota").to_numpy(), shard, n_shards, (seed, group)
        )
        sampled = members.take(np.repeat(np.arange(len(members)), counts))
        size, target_words, key = (
            sampled.field(name).to_numpy() for name in ("source_size", "words", "key")
        )
        epoch, sample_index = np.divmod(
            np.repeat(offsets, counts) + concat_ranges(counts), -(-size // block_words)
        )

        # Keep a source's partial block last in every epoch, so a sample's word offset can be derived from its index.
        block = sample_index.copy()
        is_full = sample_index < size // block_words
        epoch_keys = extend_hash(key.view(np.uint64), epoch.view(np.uint64))
        block[is_full] = permute(
            sample_index[is_full], (size // block_words)[is_full], epoch_keys[is_full]
        )
        length = (
            np.minimum(size, target_words - epoch * size) - sample_index * block_words
        ).clip(max=block_words)
        slot = (
            np.random.default_rng([seed, group, shard]).permutation(len(sampled))
            * n_groups
            + group
        )
        slot_columns = {"shard": np.full(len(sampled), shard), "slot": slot}
        block_columns = {
            "source": sampled.field("source"),
            "epoch": epoch,
            "block": block,
            "block_length": length,
        }
        return pa.record_batch(slot_columns | block_columns)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, first_shard, members in zip(
                batch["group"].to_pylist(), batch["first"].to_pylist(), batch["members"]
            ):
                for shard in range(
                    first_shard, min(first_shard + _SHARDS_PER_TASK, n_shards)
                ):
                    yield sample_shard(members.values, group, shard)

    return (
        quotas.groupBy(pmod("key", n_groups).alias("group"))
        .agg(sort_array(collect_list(struct("*"))).alias("members"))
        .withColumn(
            "first", explode(sequence(lit(0), lit(n_shards - 1), lit(_SHARDS_PER_TASK)))
        )
        .repartition(math.ceil(n_shards / _SHARDS_PER_TASK), "group", "first")
        .mapInArrow(
            sample_shards,
            "shard long, slot long, source string, epoch long, block long, block_length long",
        )
    )
