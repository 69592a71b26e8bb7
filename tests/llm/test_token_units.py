"""Test mixing and packing on token IDs. The synthetic IDs encode each token's document and position."""

import random
from collections import Counter
from itertools import accumulate, chain

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
    with_conflicting_columns,
)
from tillbook.llm.mixing import assign_round_robin_weights, mix_sources
from tillbook.llm.packing import as_padded_sequences, pack_sequences, training_costs
from tillbook.llm.spans import document_sizes, with_span_text
from tillbook.llm.units import Tokens

SCHEMA = "doc_id long, source string, ids array<int>"
TOKEN_UNIT = Tokens("ids")
PAD_ID = -1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    sizes = [rng.randint(1, 40) for _ in range(40)] + [32, 64, 700]
    regular_rows = [
        (n, "abc"[n % 3], [1000 * n + pos for pos in range(size)])
        for n, size in enumerate(sizes)
    ]
    edge_cases = [
        (50, "a", None),
        (51, "a", []),
        (52, None, [52_000, None, 52_001]),
        (None, "b", [53_000]),
        (1, "b", [7]),
    ]
    return [*regular_rows, *edge_cases, regular_rows[0], regular_rows[0]]


def count_token_ids(rows: list[tuple]) -> Counter:
    return Counter(
        token for *_, ids in rows for token in ids or [] if token is not None
    )


def packed(docs) -> list:
    plan = pack_sequences(
        document_sizes(docs, unit=TOKEN_UNIT), training_costs((16, 32)), group_pieces=30
    )
    return as_padded_sequences(
        with_span_text(plan, docs, unit=TOKEN_UNIT), PAD_ID, "ids"
    ).collect()


def test_padded_sequences_contain_every_token_once(spark, rows):
    sequences = packed(
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "text size length key"
        )
    )
    assert Counter(
        token for row in sequences for token in row.input_ids[: sum(row.lengths)]
    ) == count_token_ids(rows)
    for row in sequences:
        assert row.input_ids[sum(row.lengths) :] == [PAD_ID] * (
            row.capacity - sum(row.lengths)
        )
        assert row.capacity == (16 if sum(row.lengths) <= 16 else 32)
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths), strict=True
        ):
            piece = row.input_ids[end - length : end]
            assert piece == list(range(piece[0], piece[0] + length))
            assert any(
                piece[0] in ids
                for input_doc_id, _, ids in rows
                if input_doc_id == doc_id
            )


def test_token_mix_blocks_match_mixed_documents(spark, rows):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "text piece place"
    )
    mix = mix_sources(
        docs,
        assign_round_robin_weights(docs, (1.0, 2.0, 3.0)),
        block_words=16,
        shard_blocks=10,
        unit=TOKEN_UNIT,
    )
    blocks = mix.blocks(docs).collect()
    sources = mix.sources.collect()
    assert (
        sum(source.source_size for source in sources) == count_token_ids(rows).total()
    )
    for source in sources:
        sizes = [
            sum(map(len, block.pieces))
            for block in blocks
            if block.source == source.source
        ]
        assert abs(sum(sizes) - source.target) <= 0.5
        assert max(sizes) <= 16 and sum(size < 16 for size in sizes) <= 3
    sampled_counts = Counter(
        token for block in blocks for token in chain(*block.pieces)
    )
    assert sampled_counts <= count_token_ids(rows * 3)
    assert sampled_counts == Counter(
        token for row in mix.apply_to(docs).collect() for token in row.ids
    )


def test_word_blocks_cover_one_full_epoch(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(random.Random(n), 5 * n) for n in range(12))]
    docs = documents(spark, texts)
    blocks = (
        mix_sources(docs, assign_round_robin_weights(docs, [1.0]), block_words=16)
        .blocks(docs)
        .collect()
    )
    pieces = [
        pair
        for block in blocks
        for pair in zip(block.doc_ids, block.pieces, strict=True)
    ]
    assert all(piece in texts[doc_id] for doc_id, piece in pieces)
    assert Counter(chain(*(split_words(piece) for _, piece in pieces))) == Counter(
        chain(*map(split_words, texts))
    )


def test_empty_input_produces_no_sequences_or_blocks(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packed(docs) == []
    assert (
        mix_sources(docs, assign_round_robin_weights(docs, [1.0]), unit=TOKEN_UNIT)
        .blocks(docs)
        .collect()
        == []
    )
