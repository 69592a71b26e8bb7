"""Test that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.conditions import setting
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tillbook.llm.chat_format import (
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows: list[tuple]) -> dict[int, tuple]:
    sorted_rows = sorted(
        (conv, turn is None, turn or 0, role or "", text or "")
        for conv, turn, role, text in rows
    )
    digests = {}
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        plain_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (plain_text, loss_text)
        ]
        digests[conv_id] = (len(turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(turns_df, **options) -> dict[int, tuple]:
    rows_by_id = collect_by_id(
        compute_conversation_digests(format_conversations(turns_df, **options)),
        "conv_id",
    )
    return {conv_id: row[1:5] for conv_id, row in rows_by_id.items()}


def test_formats_chatml_with_loss_spans_in_bytes(spark):
    turns_df = spark.createDataFrame(
        [(7, 1, "assistant", "né"), (7, 0, "user", "é")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.text
        == "<|im_start|>user\né<|im_end|>\n<|im_start|>assistant\nné<|im_end|>\n"
    )
    assert (row.conv_id, row.part, row.whole, list(map(tuple, row.loss_spans))) == (
        7,
        0,
        True,
        [(52, 3)],
    )


def test_escapes_special_tokens_in_text_and_role(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "%0A",
        "%",
        "é",
        "a",
    ]
    messages = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in "rt")
        for _ in range(600)
    ]
    turns_df = spark.createDataFrame(
        [(1, n, role, text) for n, (role, text) in enumerate(messages)], TURNS_SCHEMA
    )
    row = (
        format_conversations(turns_df)
        .select("text", parse_turns(col("text")).alias("turns"))
        .first()
    )
    assert list(map(tuple, row.turns)) == messages
    assert row.text.count("<|") == 2 * len(messages)


def test_handles_nulls_ties_duplicates_and_long_texts_in_small_batches(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "Assistant", None, ""]
    rows = [
        tuple(map(rng.choice, (range(40), [None, 0, 1, 2], roles, EDGE_CASE_TEXTS)))
        for _ in range(300)
    ]
    rows += [
        (50, 0, "assistant", "é<|" * 900_000),
        (50, 1, "assistant", "<"),
        (50, 2, "assistant", "\\|"),
    ] * 2
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "user", "of nobody")], TURNS_SCHEMA
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert collect_digests(
            with_conflicting_columns(turns_df, "part section piece whole low in_loss")
        ) == expected_digests(rows)


@pytest.mark.parametrize("options", [{"part_turns": 50}, {"part_bytes": 2000}])
def test_splits_oversized_conversations_losslessly(spark, options):
    rows = [
        (1, None if n % 97 == 0 else n // 2, ["user", "assistant"][n % 2], f"turn {n}")
        for n in range(400)
    ]
    rows += [(2, 5, "assistant", "same")] * 120 + [
        (3, 10**12, "user", "short"),
        (3, None, "assistant", "one"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    parts = format_conversations(turns_df, **options).collect()
    assert sum(row.conv_id == 1 for row in parts) >= 8
    assert [row.conv_id for row in parts if row.whole] == [3]
    assert collect_digests(turns_df, **options) == expected_digests(rows)


def test_parts_are_balanced_with_skewed_turn_numbers(spark):
    turn_numbers = {1: [*range(199), 2**63 - 1], 2: [5] * 200, 3: [None] * 200}
    rows = [
        (conv, turn, "assistant", str(n % 3))
        for conv, turns in turn_numbers.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    parts = format_conversations(turns_df, part_turns=50).collect()
    assert [row.text.count("<|im_start|>") for row in parts] == [50] * 12
    assert collect_digests(turns_df, part_turns=50) == expected_digests(rows)


def test_empty_input(spark):
    assert collect_digests(spark.createDataFrame([], TURNS_SCHEMA)) == {}
