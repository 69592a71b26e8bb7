"""Format conversations as ChatML training text with loss mask spans.

    <|im_start|>user
    Hello<|im_end|>

To avoid building a string per turn, each task computes the offset of every marker, role and text in a batch and
scatters their bytes into one Arrow buffer. Each conversation is a slice of that buffer.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat,
    expr,
    floor,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    shiftleft,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tillbook.llm.batches import find_group_starts, rebatch_by_group
from tillbook.llm.expressions import let, empty_if_null, with_column_computed_once
from tillbook.operators.joins import prepare_lookup
from tillbook.operators.ordering import with_exclusive_prefix_sums
from tillbook.workspace import materialize

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

_FORMATTED_SCHEMA = "conv_id long, part long, whole boolean, text string, loss_spans array<struct<start: long, length: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
# Reserved characters in a role, and their percent-encodings.
_ROLE_ESCAPES = (("%", "%25"), ("<", "%3C"), ("\n", "%0A"))
# Scatter indices take eight bytes per byte copied, so data is copied in chunks of this size.
_SCATTER_BYTES = 1 << 20


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 10_000,
    part_bytes: int = 1 << 24,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    The output ``text`` is the formatted conversation, and ``loss_spans`` holds the UTF-8 byte ranges of the texts
    from ``loss_roles``. Control sequences in roles and texts are escaped, so content cannot inject a turn.

    A conversation with more than ``part_turns`` turns is split across tasks, and one larger than ``part_bytes`` is
    split at turn boundaries. It then has multiple rows with ``whole`` false, to be concatenated in ``part`` order.

    A null role or text is treated as empty, and a single turn is never split. Null turn numbers sort last, ties
    are broken by role and then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    are dropped. Other columns are ignored, and empty input produces empty output.
    """
    role = empty_if_null("role")
    text = empty_if_null("text")
    normalized = turns.select(
        col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    order_by = [asc_nulls_last("turn"), col("role"), col("text")]
    sections = _with_section(normalized.dropna(subset="conv_id"), order_by, part_turns)

    window = Window.partitionBy("conv_id", "section").orderBy(*order_by)
    turn_bytes = (
        octet_length("role")
        + octet_length("text")
        + len(TURN_START + ROLE_END + TURN_END)
    )
    piece = floor(
        (
            F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - turn_bytes
        )
        / part_bytes
    )
    last_piece = F.max("piece").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        sections.withColumn("piece", piece)
        .withColumn("whole", (col("section") == 0) & (last_piece == 0))
        .sortWithinPartitions("conv_id", "section", *order_by)
        .select(
            "conv_id",
            (shiftleft("section", 32) + col("piece")).alias("part"),
            "whole",
            _escape_role(col("role")).alias("role"),
            escape_text(col("text")).alias("text"),
            col("role").isin(*loss_roles).alias("in_loss"),
        )
        .mapInArrow(
            lambda batches: map(
                _format_turns, rebatch_by_group(batches, ["conv_id", "part"])
            ),
            _FORMATTED_SCHEMA,
        )
    )


def escape_text(text: Column) -> Column:
    r"""Escape ``<|`` as ``<\|``. Already escaped sequences get one more backslash, so escaping is reversible."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    """Reverse ``escape_text``."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        header_length = length(role) + len(ROLE_END)
        content = turn.substr(
            header_length + 1, length(turn) - header_length - len(TURN_END)
        )
        return struct(
            _unescape_role(role).alias("role"), unescape_text(content).alias("text")
        )

    return transform(
        F.filter(split(text, rf"\Q{TURN_START}\E"), lambda turn: turn != ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss mask span."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: data.substr(span["start"] + 1, span["length"]).cast("string"),
        )

    return transform(let(text.cast("binary"), slice_spans), unescape_text)


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute checksums and counts for reconciling each with its source.

    ``turns_sha256`` covers the role, newline, text and newline of every turn; ``loss_sha256`` and ``loss_chars``
    cover the text in the loss spans. Multipart conversations are hashed incrementally, one part at a time.
    """
    parsed = with_column_computed_once(formatted, "turns", parse_turns(col("text")))
    plain_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join(extract_loss_texts(col("text"), col("loss_spans")), "")
    texts = parsed.withColumns(
        {"plain": array_join(plain_turns, ""), "loss": loss_text}
    )
    is_whole = col("whole")
    parts = materialize(
        texts.select(
            "conv_id",
            size("turns").cast("long").alias("n_turns"),
            sha2("plain", 256).alias("turns_sha256"),
            length("loss").cast("long").alias("loss_chars"),
            sha2("loss", 256).alias("loss_sha256"),
            length("text").cast("long").alias("formatted_chars"),
            when(~is_whole, struct("part", "plain", "loss")).alias("excerpt"),
        )
    )
    excerpts = (
        parts.filter("excerpt IS NOT NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "excerpt.part")
    )
    return (
        parts.filter("excerpt IS NULL")
        .drop("excerpt")
        .union(excerpts.mapInArrow(_digest_excerpts, _DIGESTS_SCHEMA))
    )


def _with_section(
    turns: DataFrame, order_by: Sequence[Column], part_turns: int
) -> DataFrame:
    """Split oversized conversations into sections of ``part_turns`` turns, numbered from 1; others get section 0.

    Sections are assigned by rank, so they are evenly sized even if turn numbers are skewed or duplicated.
    """
    oversized_ids = prepare_lookup(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns).drop("count")
    )
    unsplit_turns = turns.withColumn("section", lit(0).cast("long"))
    if oversized_ids.isEmpty():
        return unsplit_turns
    ranked = with_exclusive_prefix_sums(
        turns.join(oversized_ids, "conv_id", "left_semi"),
        ["conv_id"],
        order_by,
        {"rank": lit(1)},
    )
    split_turns = ranked.withColumn("section", expr(f"rank DIV {part_turns} + 1")).drop(
        "rank"
    )
    return unsplit_turns.join(oversized_ids, "conv_id", "left_anti").unionByName(
        split_turns
    )


def _escape_role(role: Column) -> Column:
    for character, encoded in _ROLE_ESCAPES:
        role = replace(role, lit(character), lit(encoded))
    return role


def _unescape_role(role: Column) -> Column:
    for character, encoded in reversed(_ROLE_ESCAPES):
        role = replace(role, lit(encoded), lit(character))
    return role


def _format_turns(turns: pa.Table) -> pa.RecordBatch:
    """Format sorted turns. Each has five segments: start marker, role, newline, text and end marker."""
    role_bytes, role_offsets = _bytes_and_offsets(turns["role"])
    text_bytes, text_offsets = _bytes_and_offsets(turns["text"])
    segment_lengths = (
        len(TURN_START),
        np.diff(role_offsets),
        len(ROLE_END),
        np.diff(text_offsets),
        len(TURN_END),
    )
    lengths = np.column_stack(np.broadcast_arrays(*segment_lengths))
    turn_pos, role_pos, role_end_pos, text_pos, turn_end_pos = (
        np.cumsum(lengths).reshape(lengths.shape) - lengths
    ).T

    buffer = pa.allocate_buffer(int(lengths.sum()))
    output = np.frombuffer(buffer, np.uint8)
    for marker, starts in (
        (TURN_START, turn_pos),
        (ROLE_END, role_end_pos),
        (TURN_END, turn_end_pos),
    ):
        output[starts[:, None] + np.arange(len(marker))] = np.frombuffer(
            marker.encode(), np.uint8
        )
    _scatter(output, role_pos, role_bytes, role_offsets)
    _scatter(output, text_pos, text_bytes, text_offsets)

    group_starts = find_group_starts(turns, ["conv_id", "part"])
    group_bounds = np.append(group_starts, len(turns))
    offsets = np.append(turn_pos[group_starts], len(output))
    texts = pa.LargeStringArray.from_buffers(
        len(group_starts), pa.py_buffer(offsets), buffer
    ).cast(pa.string())

    loss_indices = np.flatnonzero(turns["in_loss"].to_numpy())
    span_starts = text_pos - np.repeat(offsets[:-1], np.diff(group_bounds))
    spans = pa.StructArray.from_arrays(
        [span_starts[loss_indices], np.diff(text_offsets)[loss_indices]],
        ["start", "length"],
    )
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_indices, group_bounds), spans
    )
    group_columns = {
        name: turns[name].take(group_starts).combine_chunks()
        for name in ("conv_id", "part", "whole")
    }
    return pa.record_batch({**group_columns, "text": texts, "loss_spans": loss_spans})


def _bytes_and_offsets(strings: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = strings.cast(pa.large_binary()).combine_chunks()
    _, offset_buffer, data = combined.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(combined) + 1, combined.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _scatter(
    output: np.ndarray, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    """Copy each string, delimited by ``offsets`` in ``data``, to its start position in ``output``."""
    shifts = starts - offsets[:-1]
    for low in range(0, len(data), _SCATTER_BYTES):
        high = min(low + _SCATTER_BYTES, len(data))
        output[
            np.arange(low, high) + np.repeat(shifts, np.diff(offsets.clip(low, high)))
        ] = data[low:high]


def _digest_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = np.zeros(3, np.int64)
        for part in parts:
            turns_hash.update(part["excerpt"]["plain"].encode())
            loss_hash.update(part["excerpt"]["loss"].encode())
            totals += part["n_turns"], part["loss_chars"], part["formatted_chars"]
        n_turns, loss_chars, formatted_chars = totals
        digests = {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }
        yield pa.RecordBatch.from_pylist([digests])
