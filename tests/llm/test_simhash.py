"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    reference_connected_components,
    split_words,
    with_conflicting_columns,
)
from tests.rows import values
from tillbook.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, int]:
    ids = range(len(fingerprints))
    edges = (
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(ids, edges)


def test_fingerprints_and_clusters_match_reference(spark, tmp_path):
    rng = random.Random(3)
    originals = [prose(rng, rng.choice([2, 3, 4, 50, 600])) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *(f"{text} more" for text in originals),
        *map(str.upper, originals),
    ]
    texts.append(prose(rng, 30_000))
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint component_id node hashes"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in brute_force_components(fingerprints).items()
    ]
    result_df = queries.simhash_near_duplicates(spark, str(tmp_path))
    assert values(result_df, "doc_id", "fingerprint", "component_id") == expected


@pytest.mark.parametrize(
    "distance, segments, bucket_rows",
    [(3, 2, 4096), (3, 2, 150), (3, 4, 4096), (6, 3, 4096)],
)
def test_clusters_match_brute_force_regardless_of_bucketing(
    spark, monkeypatch, distance, segments, bucket_rows
):
    rng = random.Random(4)

    def flip_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints += [
        flip_bits(value, range(64), rng.randint(1, distance + 1))
        for value in fingerprints
    ]
    fingerprints += [
        flip_bits(fingerprints[0], range(32, 64), rng.randint(3, 6)) for _ in range(400)
    ]
    fingerprints += [
        flip_bits(value, range(64), distance) for value in fingerprints[-150:]
    ]
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs)
    input_df = spark.createDataFrame(signed_rows, "doc_id long, fingerprint long")
    clusters = simhash.cluster_by_simhash(
        input_df, max_distance=distance, segments=segments, bucket_rows=bucket_rows
    )
    assert dict(values(clusters, "doc_id", "component_id")) == brute_force_components(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    ids_and_texts = [
        (5, "a b c d"),
        (5, "a b c d"),
        (9, "A b  c d"),
        (2, None),
        (3, " "),
        (4, "x"),
        (None, "x"),
    ]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in ids_and_texts]
    )
    docs = with_conflicting_columns(docs, "row rows rank component_id")
    docs = docs.select(*reversed(docs.columns))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "x"),
        (2, None),
        (4, "x"),
        (5, "a b c d"),
    ]


def test_empty_input(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).collect() == []
