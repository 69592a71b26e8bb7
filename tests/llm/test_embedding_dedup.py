"""Test embedding clustering against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.rows import values
from tillbook.llm.embedding_dedup import cluster_embeddings
from tillbook.llm.rounded_vectors import quantize_vector, quantization_error_bounds
from tillbook.llm.vector_cells import CellTree, assign_cells

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def create_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


@pytest.mark.parametrize(
    "tree",
    [CellTree(cell_rows=64), CellTree(cell_rows=64, branching=24)],
    ids=["flat", "deep"],
)
def test_high_recall_and_no_false_positives_near_threshold(spark, tree):
    rng = np.random.default_rng(5)
    originals = unit(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals[:1000], 0.9501),
            make_vectors_at_cosine(rng, originals[-500:], 0.9499),
        ]
    )
    actual = values(
        cluster_embeddings(create_embeddings_df(spark, vectors), tree=tree),
        *RESULT_COLUMNS
    )
    expected = brute_force_components(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.9 * sum(row[1] for row in expected)


def test_large_duplicate_clusters_are_counted_exactly_across_blocks(spark):
    rng = np.random.default_rng(6)
    originals = unit(rng.normal(size=(600, 32)))
    tight, loose = (np.repeat(originals[n : n + 1], 250, axis=0) for n in range(2))
    clusters = [
        make_vectors_at_cosine(rng, tight, 0.998),
        make_vectors_at_cosine(rng, tight[:40], 0.955),
        make_vectors_at_cosine(rng, loose, 0.975),
    ]
    vectors = np.vstack(
        [originals, *clusters, clusters[0][:30], clusters[2][:30], 3 * originals[5:9]]
    )
    tree = CellTree(cell_rows=200, block_rows=90, clique_rows=50)
    assert values(
        cluster_embeddings(create_embeddings_df(spark, vectors), tree=tree),
        *RESULT_COLUMNS
    ) == brute_force_components(vectors)

    points_df = create_embeddings_df(spark, vectors).selectExpr(
        "*", "vec_id AS node", "vec_id AS digest", "1L AS copies"
    )
    points_df = points_df.withColumn("vector", quantize_vector("embedding"))
    cliques_df = (
        assign_cells(points_df, 0.95, tree)
        .filter("node BETWEEN 600 AND 849")
        .select("clique")
        .distinct()
    )
    assert [row.clique is not None for row in cliques_df.collect()] == [True]


def test_quantization_does_not_change_matches_near_threshold(spark):
    rng = np.random.default_rng(7)
    originals = unit(rng.standard_cauchy(size=(300, 48)))
    neighbors = [
        make_vectors_at_cosine(rng, originals, 0.95 + offset)
        for offset in (-1e-3, -1e-10, 1e-10, 1e-3, 1e-2)
    ]
    vectors = np.vstack([originals, *neighbors, neighbors[2][:50]])
    exhaustive_tree = CellTree(cell_rows=3000, block_rows=700)
    assert values(
        cluster_embeddings(create_embeddings_df(spark, vectors), tree=exhaustive_tree),
        *RESULT_COLUMNS
    ) == brute_force_components(vectors)


@pytest.mark.parametrize("length", [1, 2, 64, 1500])
def test_quantization_error_is_within_bounds(spark, length):
    rng = np.random.default_rng(8)
    worst_case = np.append(-127, np.full(length - 1, 0.499))
    vectors = np.vstack(
        [
            rng.normal(size=(100, length)),
            rng.standard_cauchy(size=(100, length)),
            worst_case,
        ]
    )
    quantized = values(
        create_embeddings_df(spark, vectors).withColumn(
            "vector", quantize_vector("embedding")
        ),
        "vec_id",
        "vector",
    )
    directions = unit(np.array([vector for _, vector in quantized], float))
    assert (
        np.linalg.norm(directions - unit(vectors), axis=1)
        <= quantization_error_bounds(directions)
    ).all()


def test_zero_and_invalid_vectors_form_singleton_clusters(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    valid = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, 5.0]),
        (23, [-1.0, 5.0]),
    ]
    df = spark.createDataFrame(
        [*enumerate(invalid), *valid, (None, [1.0, 1.0])], EMBEDDINGS_SCHEMA
    )
    expected_invalid = [(n, 0, n, True) for n in range(len(invalid))]
    expected_valid = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (23, 1, 23, True),
    ]
    assert (
        values(
            cluster_embeddings(
                with_conflicting_columns(df, "vector node cell kept n_links")
            ),
            *RESULT_COLUMNS
        )
        == expected_invalid + expected_valid
    )


def test_empty_input(spark):
    assert (
        cluster_embeddings(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect() == []
    )
