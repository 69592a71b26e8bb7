"""Near-duplicate detection with SimHash (Charikar 2002) and multi-index hashing (Norouzi et al. 2012).

Two fingerprints within Hamming distance r differ by at most r // m bits in at least one of their m segments. Each
fingerprint is therefore indexed by each of its segments and probes a small Hamming ball around that segment. The
resulting candidates are verified using the full Hamming distance.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.batches import (
    concat_ranges,
    find_group_starts,
    flatten_with_lengths,
    use_small_batches,
    rebatch_by_group,
)
from tillbook.llm.expressions import ascii_lower, let, extract_words
from tillbook.llm.forest import UnionFind
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import prepare_lookup, hint_by_size
from tillbook.workspace import materialize

# A bucket is keyed by a mask of the bits on which its members may still differ, and the value of the remaining bits.
_BUCKET_KEYS = ["free_bits", "value"]
_CANDIDATE_BATCH_SIZE = 1 << 20


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Cluster by ``text`` and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component. Fingerprints within Hamming distance
    ``max_distance`` are connected, with no false negatives. Fingerprints are deduplicated before the search,
    buckets larger than ``bucket_rows`` are split, and a task emits at most one edge per fingerprint, so a large
    cluster of duplicates neither overloads a task nor emits all its pairs.
    Increase ``segments`` for larger distances to keep the probe radius at one or two bits.

    Null and blank texts have fingerprint zero and are clustered normally. Texts are not truncated. Duplicate rows
    each get a result, different texts with the same id may merge their clusters, and rows with a null id are
    dropped. Other columns are ignored, and empty input gives empty output.
    """
    doc_fingerprints = materialize(
        fingerprints(docs.filter(col("doc_id").isNotNull()), shingle_words)
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    members = _split_oversized_buckets(
        _build_entries_and_probes(distinct_fingerprints, max_distance, segments),
        max_distance,
        bucket_rows,
    )
    edges = (
        members.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "is_probe")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "node long, root long",
        )
    )
    components = distinct_fingerprints.join(
        find_connected_components(edges), "node", "left"
    )
    component_lookup = components.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    return doc_fingerprints.join(component_lookup, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``cluster_by_simhash`` cluster, preserving all columns.

    If several rows share that id, one whose text sorts first is kept. All rows with a null id are kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    id_stats = clusters.groupBy("doc_id").agg(
        F.max("component_id").alias("component_id"), count("*").alias("rows")
    )
    ids_to_dedup = materialize(id_stats.filter("doc_id <> component_id OR rows > 1"))
    unique_docs = docs.join(
        hint_by_size(ids_to_dedup.select("doc_id")), "doc_id", "left_anti"
    ).to(docs.schema)
    tied_ids = ids_to_dedup.filter("doc_id = component_id").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    tied_docs = docs.join(hint_by_size(tied_ids), "doc_id", "left_semi").to(docs.schema)
    candidates = tied_docs.select(
        "doc_id", struct("text").alias("rank"), struct("*").alias("row")
    )
    return unique_docs.union(
        candidates.groupBy("doc_id")
        .agg(min_by("row", "rank").alias("row"))
        .select("row.*")
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in more than half of the text's XXH64 shingle hashes.

    Shingles are ASCII-lowercased word n-grams joined by spaces. A text shorter than ``shingle_words`` is one shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array(lit(0)))

    use_small_batches(docs.sparkSession)
    hashes = let(extract_words(ascii_lower("text")), hash_shingles)
    hashed = docs.select(col("doc_id").cast("long"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        lambda batches: map(_compute_fingerprints, batches),
        "doc_id long, fingerprint long",
    )


def _compute_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, lengths = flatten_with_lengths(batch["hashes"])
    starts = np.cumsum(lengths) - lengths
    majority = np.empty((len(batch), 64), bool)
    for byte, column in enumerate(
        hashes.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T
    ):
        values = np.ascontiguousarray(column)
        for bit in range(8):
            majority[:, 8 * byte + bit] = (
                np.add.reduceat(values >> bit & 1, starts, dtype=np.int32)
                > lengths // 2
            )
    simhashes = np.packbits(majority, bitorder="little").view("<i8")
    return pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": simhashes})


def _build_entries_and_probes(
    distinct_fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Emit an index entry for each fingerprint segment, plus probes for the values in its Hamming ball.

    For any two distinct values, only the larger probes the smaller, which halves the number of probes.
    """
    mask_structs = [
        f"named_struct('segment', {_bitmask_literal(bits)}, 'flips', {_bitmask_literal(flips)}, 'top_flip', {_bitmask_literal(flips[-1:])})"
        for bits in np.array_split(np.arange(64), segments)
        for radius in range(max_distance // segments + 1)
        for flips in combinations(bits, radius)
    ]
    return (
        distinct_fingerprints.selectExpr(
            "*", f"inline(array({', '.join(mask_structs)}))"
        )
        .filter("fingerprint & top_flip = top_flip")
        .selectExpr(
            "~segment AS free_bits",
            "(fingerprint ^ flips) & segment AS value",
            "flips <> 0 AS is_probe",
            "fingerprint",
            "node",
        )
    )


def _bitmask_literal(bits) -> str:
    """Return a SQL long literal with only the given bit positions set."""
    return f"{np.sum(1 << np.array(bits, np.int64))}L"


def _split_oversized_buckets(
    members: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Repeatedly split oversized buckets, keeping every near-duplicate pair together in at least one bucket."""
    finalized = []
    should_split = (col("count") > bucket_rows) & (
        bit_count("free_bits") > max_distance
    )
    while not (
        oversized := prepare_lookup(
            members.groupBy(*_BUCKET_KEYS).count().filter(should_split).drop("count")
        )
    ).isEmpty():
        finalized.append(members.join(oversized, _BUCKET_KEYS, "left_anti"))
        split_buckets = partial(_divide_buckets, shares=max_distance + 1)
        members = materialize(
            members.join(oversized, _BUCKET_KEYS, "left_semi").mapInArrow(
                split_buckets, members.schema
            )
        )
    return reduce(DataFrame.unionByName, finalized, members)


def _divide_buckets(
    batches: Iterator[pa.RecordBatch], shares: int
) -> Iterator[pa.RecordBatch]:
    """Partition the free bits into ``shares`` disjoint masks and emit each row to one sub-bucket per mask.

    With more masks than differing bits, a near-duplicate pair matches exactly on at least one mask.
    """
    for batch in batches:
        for free_bits in np.unique(batch["free_bits"]):
            rows = batch.filter(batch["free_bits"].to_numpy() == free_bits)
            bits = np.flatnonzero(free_bits >> np.arange(64) & 1)
            for mask in (np.sum(1 << bits[offset::shares]) for offset in range(shares)):
                value = rows["value"].to_numpy() | rows["fingerprint"].to_numpy() & mask
                bucket = {
                    "free_bits": np.full(len(rows), free_bits & ~mask),
                    "value": value,
                }
                yield pa.record_batch(
                    {name: bucket.get(name, rows[name]) for name in rows.schema.names}
                )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check each bucket member's Hamming distance to the preceding index entries. Entries must sort before probes."""
    for members in rebatch_by_group(batches, _BUCKET_KEYS):
        starts = find_group_starts(members, _BUCKET_KEYS)
        sizes = np.diff(starts, append=len(members))
        entry_counts = np.add.reduceat(
            ~members["is_probe"].to_numpy(), starts, dtype=np.int64
        )
        first_entry = np.repeat(starts, sizes)
        candidate_counts = np.minimum(
            concat_ranges(sizes), np.repeat(entry_counts, sizes)
        )
        simhashes = members["fingerprint"].to_numpy().view(np.uint64)
        nodes = members["node"].to_numpy()

        union_find = UnionFind(nodes)
        split_indices = (
            np.flatnonzero(
                np.diff(np.cumsum(candidate_counts) // _CANDIDATE_BATCH_SIZE)
            )
            + 1
        )
        for row_indices in np.split(np.arange(len(members)), split_indices):
            left = np.repeat(row_indices, candidate_counts[row_indices])
            right = first_entry[left] + concat_ranges(candidate_counts[row_indices])
            is_match = (
                np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
            )
            union_find.link(left[is_match], right[is_match])
        roots = union_find.smallest_ids()
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
