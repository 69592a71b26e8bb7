"""Pack documents into training sequences of several allowed lengths, splitting only those that exceed the longest.

Uses best-fit decreasing for bin packing with variable bin size and cost (Crainic et al. 2011). Pieces are placed
longest first, each in the open sequence, of any length, that it fits most tightly. If none has room, a new sequence
is opened with the lowest cost per token among the lengths that fit the piece. Finally, each sequence is resized to
the cheapest length that fits its contents.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.spans import TEXT_KEY
from tillbook.workspace import materialize

_PIECE_COLUMNS = (*TEXT_KEY, "size", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "position")


def training_costs(
    capacities: Iterable[int], overhead: int = 128, attention_span: int = 32_768
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, token count and a quadratic attention term."""
    return {
        capacity: overhead + capacity + capacity**2 / attention_span
        for capacity in capacities
    }


DEFAULT_COSTS = training_costs((512, 1024, 2048, 4096, 8192))


def pack_sequences(
    doc_sizes: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    group_pieces: int = 4096,
) -> DataFrame:
    """Pack documents (``doc_id``, ``text_hash``, ``size`` in any unit) into sequences of the lengths in ``costs``.

    Returns one row per piece, with those three columns, its span (``start``, ``length``), its ``position`` in the
    sequence, and the ``sequence_id`` and ``capacity`` of that sequence. Pieces are hash-partitioned into groups of
    about ``group_pieces`` and each group is packed in a single task, leaving only a few partially filled sequences
    per group. The result is deterministic.

    A document that exceeds the longest sequence is split into full-length pieces and a remainder. A document with
    a zero or null size yields a row of length 0 with no sequence. Every duplicate row is packed, and many copies
    are spread across groups. Ties are broken by id, and null ids are treated as ordinary values. Other columns are
    ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    size = greatest(col("size").cast("long"), lit(0))
    max_capacity = max(costs)
    doc_counts = materialize(
        doc_sizes.groupBy(*TEXT_KEY, size.alias("size")).agg(count("*").alias("copies"))
    )
    pieces = (
        doc_counts.filter("size > 0")
        .withColumn(
            "start", explode(sequence(lit(0), col("size") - 1, lit(max_capacity)))
        )
        .withColumn("length", least(col("size") - col("start"), lit(max_capacity)))
    )
    n_groups = math.ceil((pieces.agg(F.sum("copies")).first()[0] or 1) / group_pieces)

    n_salts = least("copies", lit(n_groups))
    salted_pieces = pieces.withColumn(
        "share", explode(sequence(lit(0), n_salts - 1))
    ).select(
        *_PIECE_COLUMNS,
        pmod(
            pmod(xxhash64(*TEXT_KEY, "start"), n_groups) + col("share"), n_groups
        ).alias("group"),
        floor((col("copies") + col("share")) / n_salts).alias("copies"),
    )
    schema = ", ".join(
        f"{name} long" for name in (*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS)
    )
    packed = salted_pieces.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, dict(costs)), schema
    )

    empty_docs = doc_counts.filter("size = 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    empty_pieces = empty_docs.select(
        *TEXT_KEY, "size", col("size").alias("start"), col("size").alias("length")
    )
    return packed.unionByName(empty_pieces, allowMissingColumns=True)


def as_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``capacity``, ``n_tokens`` used, and sorted ``pieces`` with all columns."""
    piece_columns = [name for name in pieces.columns if name not in _PLACEMENT_COLUMNS]
    sorted_pieces = sort_array(collect_list(struct("position", *piece_columns)))
    by_sequence = pieces.dropna(subset="sequence_id").groupBy("sequence_id", "capacity")
    return by_sequence.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )


def as_padded_sequences(
    pieces: DataFrame, pad_id: int, tokens_column: str = "tokens"
) -> DataFrame:
    """Return one training row per sequence, with its pieces' tokens as ``input_ids`` padded to ``capacity``.

    ``doc_ids`` and ``lengths`` describe the pieces in order, so attention can be masked at piece boundaries.
    """
    sequences = as_sequences(
        pieces.select(
            *_PLACEMENT_COLUMNS, "doc_id", "length", col(tokens_column).alias("ids")
        )
    )
    padding = array_repeat(lit(pad_id), (col("capacity") - col("n_tokens")).cast("int"))
    return sequences.select(
        "sequence_id",
        "capacity",
        concat(flatten("pieces.ids"), padding).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit(
    lengths: Iterable[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in the given order; return each piece's bin and position, and each bin's final capacity."""
    by_cost_per_token = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bin_ids, positions, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        best_index = bisect_left(open_bins, (length, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = next(
                capacity for capacity in by_cost_per_token if capacity >= length
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return (
        bin_ids,
        positions,
        [next(capacity for capacity in by_cost if capacity >= load) for load in loads],
    )


def _pack_group(group: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    ordered = group.sort_by(
        [
            ("length", "descending"),
            *[(name, "ascending") for name in (*TEXT_KEY, "size", "start")],
        ]
    )
    pieces = ordered.take(
        np.repeat(np.arange(len(ordered)), ordered["copies"].to_numpy())
    )
    bin_ids, positions, capacities = map(
        np.array, best_fit(pieces["length"].to_pylist(), costs)
    )
    placement = (
        (group["group"][0].as_py() << 32) + bin_ids,
        capacities[bin_ids],
        positions,
    )
    return pa.table(
        {
            **{name: pieces[name] for name in _PIECE_COLUMNS},
            **dict(zip(_PLACEMENT_COLUMNS, placement)),
        }
    )
