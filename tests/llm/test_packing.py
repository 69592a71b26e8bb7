"""Sequence packing places every word exactly once, respects capacity and keeps padding low."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from tillbook.llm.packing import as_sequences, best_fit, pack_sequences, training_costs
from tillbook.llm.spans import document_sizes, salt_skewed_keys, with_span_text

COSTS = {16: 24.0, 32: 36.0, 64: 80.0}
SIZES_SCHEMA = "doc_id long, text_hash long, size long"


def reference_best_fit(
    lengths: list[int], costs: dict[int, float]
) -> tuple[list[int], list[int]]:
    capacities, loads, assignments = [], [], []
    for length in lengths:
        fits = [
            (size - load, n)
            for n, (size, load) in enumerate(zip(capacities, loads))
            if size - load >= length
        ]
        if not fits:
            capacities.append(
                min(
                    (size for size in costs if size >= length),
                    key=lambda size: costs[size] / size,
                )
            )
            loads.append(0)
        assignments.append(min(fits)[1] if fits else len(loads) - 1)
        loads[assignments[-1]] += length
    return assignments, [
        min((size for size in costs if size >= load), key=costs.get) for load in loads
    ]


def test_best_fit_opens_bins_with_lowest_cost_per_token_then_shrinks_them():
    assert best_fit([40, 30, 24, 5, 2], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 40, 0, 30],
        [64, 32, 16],
    )


def test_best_fit_matches_brute_force_search():
    rng = random.Random(17)
    for _ in range(50):
        lengths = sorted(
            (rng.randint(1, rng.choice([8, 64])) for _ in range(100)), reverse=True
        )
        bins, _, capacities = best_fit(lengths, COSTS)
        assert (bins, capacities) == reference_best_fit(lengths, COSTS)


def test_pieces_reconstruct_texts_and_are_contiguous_within_sequences(spark):
    rng = random.Random(18)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " + prose(rng, n) + "\n" for n in (64, 65, 128, 20_000)),
    ]
    texts += [prose(rng, rng.randint(1, 70)) for _ in range(300)]
    docs = with_conflicting_columns(
        documents(spark, texts), "size start length key spans group"
    )
    pieces = with_span_text(
        pack_sequences(document_sizes(docs), COSTS, group_pieces=200), docs
    )

    pieces_by_doc = defaultdict(list)
    for doc_id, _, length, text, sequence in values(
        pieces, "doc_id", "start", "length", "text", "sequence_id"
    ):
        assert len(split_words(text)) == length and (sequence is None) == (length == 0)
        pieces_by_doc[doc_id].append(text)
    assert ["".join(pieces_by_doc[n]) for n in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(
        len(pieces_by_doc[n]) == 1
        for n, text in enumerate(texts)
        if len(split_words(text)) <= 64
    )

    sequences = as_sequences(pieces).collect()
    for sequence in sequences:
        ends = [piece.position + piece.length for piece in sequence.pieces]
        assert [piece.position for piece in sequence.pieces] == [0, *ends[:-1]]
        assert sequence.capacity == min(size for size in COSTS if size >= ends[-1])
    assert sum(row.n_tokens for row in sequences) > 0.97 * sum(
        row.capacity for row in sequences
    )


def test_duplicate_rows_are_distributed_across_groups_deterministically(spark):
    rows = [(1, 1, 10)] * 1000 + [(None, 2, 7), (2, 3, None), (2, 3, 0)]
    sizes = spark.createDataFrame(rows, SIZES_SCHEMA)
    packed, repacked = (
        values(pack_sequences(df, COSTS, 100), "*")
        for df in (sizes, sizes.repartition(5))
    )
    assert packed == repacked
    assert Counter(row[0] for row in packed) == {1: 1000, None: 1, 2: 2}
    assert (
        max(Counter(row[5] >> 32 for row in packed if row[5] is not None).values())
        <= 100
    )


def test_salting_preserves_span_text_for_duplicate_rows(spark):
    texts = {1: prose(random.Random(19), 150), 2: None, None: "a b"}
    duplicates = [
        {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
    ] * 100
    docs = documents(spark, [*duplicates, "once"])
    pieces = with_conflicting_columns(
        pack_sequences(document_sizes(docs), COSTS), "serial salt salts key span"
    )
    salted_rows = values(with_span_text(pieces, docs, spans_at_once=20), "*")
    assert len(salted_rows) == 501 and salted_rows == values(
        with_span_text(pieces, docs), "*"
    )


def test_salting_balances_skewed_key_and_replicates_only_its_text(spark):
    refs = spark.createDataFrame([("hot",)] * 1000 + [("rare",)], "key string")
    refs, texts = salt_skewed_keys(refs, refs.distinct(), uses_at_once=100)
    key_counts = [
        row["count"] for row in refs.join(texts, "key").groupBy("key").count().collect()
    ]
    assert (
        texts.count() == len(key_counts) == 11
        and sum(key_counts) == 1001
        and max(key_counts) < 150
    )


def test_accepts_empty_input_but_rejects_empty_sequence_lengths(spark):
    empty_df = spark.createDataFrame([], SIZES_SCHEMA)
    assert pack_sequences(empty_df).collect() == []
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(empty_df, training_costs([]))
