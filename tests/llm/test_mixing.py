"""Source mixing meets its word count targets without exceeding the epoch limit."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from tillbook.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    permute,
    shard_counts,
)

WEIGHTS_SCHEMA = "source string, weight double"
SMALL_BLOCKS = {"block_words": 16, "shard_blocks": 10}


def reference_source_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if weights[source] * rate > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(19)
    counts = {"big": 150, "Z": 30, "a": 22, "\uffff": 2, "😀": 14, "": 9, None: 25}
    records = [
        {"source": name, "text": prose(rng, rng.randint(1, 70))}
        for name, n in counts.items()
        for _ in range(n)
    ]
    records += [{"source": "a", "text": text} for text in EDGE_CASE_TEXTS]
    return records + [
        {"source": "big", "text": prose(rng, 5000)},
        {"source": "mute", "text": None},
    ]


@pytest.mark.parametrize("sources_per_draw", [4096, 3])
def test_mix_meets_source_targets_without_repeats_within_an_epoch(
    spark, rows, sources_per_draw
):
    docs = with_conflicting_columns(
        documents(spark, rows), "size offset weight target taken key row spans epoch"
    )
    mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, (1, 2, 3)),
        sources_per_draw=sources_per_draw,
        **SMALL_BLOCKS
    )
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_source_targets(sizes)
    usage = collect_by_id(mix.usage())
    sampled_sizes = Counter()
    for n, row in enumerate(rows):
        source = row["source"]
        assert usage[n][1:4] == (
            len(split_words(row["text"])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        sampled_sizes[source] += usage[n].taken
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )

    spans = mix.spans.collect()
    position_counts = Counter(
        (span.doc_id, span.epoch, span.start + n)
        for span in spans
        for n in range(span.length)
    )
    assert max(position_counts.values()) == 1 and {
        epoch for _, epoch, _ in position_counts
    } == {0, 1, 2}
    slot_sizes = Counter()
    for span in spans:
        slot_sizes[span.shard, span.slot] += span.length
    assert max(slot_sizes.values()) == 16 and sum(
        length < 16 for length in slot_sizes.values()
    ) <= 3 * len(sizes)

    mixed_df = mix.apply_to(docs)
    assert mixed_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, word)
        for row in mixed_df.collect()
        for word in split_words(row.text)
    )
    doc_words = [split_words(row["text"]) for row in rows]
    assert actual == Counter(
        (doc_id, doc_words[doc_id][pos]) for doc_id, _, pos in position_counts
    )


def test_mix_is_deterministic_and_depends_on_seed(spark, rows):
    docs = documents(spark, rows)
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], WEIGHTS_SCHEMA)

    def collect_spans(df, seed: int) -> list[tuple]:
        mix = mix_sources(df, weights, share=0.1, seed=seed, **SMALL_BLOCKS)
        return values(mix.spans, "source", "shard", "slot", "doc_id", "start", "length")

    baseline = collect_spans(docs, 0)
    assert {span[0] for span in baseline} == {"big", None}
    assert baseline == collect_spans(docs.repartition(7), 0) != collect_spans(docs, 1)


def test_duplicate_rows_are_sampled_separately_up_to_epoch_limit(spark):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": "a b c"} for doc_id in (1, 1, None)]
    )
    mix = mix_sources(
        docs,
        spark.createDataFrame([("web", 1.0), ("gone", 5.0)], WEIGHTS_SCHEMA),
        share=10,
    )
    assert values(mix.usage(), "doc_id", "target", "taken") == [
        (None, 27, 9),
        (1, 27, 9),
        (1, 27, 9),
    ]
    for mixed_df in (mix.apply_to(docs), mix.apply_to(docs, copies_at_once=2)):
        assert (
            values(mixed_df, "doc_id", "text")
            == [(None, "a b c")] * 3 + [(1, "a b c")] * 6
        )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        mix_sources(docs, assign_round_robin_weights(docs, [1.0])).usage().collect()
        == []
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_each_index_once(size):
    orders = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert size < 16 or orders[0] != orders[1]


def test_shards_are_balanced_and_meet_quotas_exactly():
    quotas = np.array([5000, 3000, 1999, 1, 0])
    counts, offsets = map(
        np.array, zip(*(shard_counts(quotas, shard, 13, [0]) for shard in range(13)))
    )
    np.testing.assert_array_equal(counts.sum(axis=0), quotas)
    np.testing.assert_array_equal(np.cumsum(counts, axis=0) - counts, offsets)
    assert set(counts.sum(axis=1)) == {769, 770}
    assert 0 < np.abs(counts[:, 0] / 769 - 0.5).max() < 0.1
