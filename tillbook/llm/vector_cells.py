"""Assign vectors to their nearest cells in a spherical k-means tree.

At each level, every cell is split by a separate k-means model, fitted in one task on a bounded sample of the cell.
The depth is chosen to keep cells small, so the cost per vector is logarithmic in the number of vectors, and the
full set of centroids is never collected in one place.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    xxhash64,
)

from tillbook.llm.batches import flatten_with_lengths
from tillbook.llm.expressions import lottery
from tillbook.llm.rounded_vectors import chord_distance, quantization_error_bounds
from tillbook.operators.joins import prepare_lookup
from tillbook.workspace import materialize

# Columns describing a distinct vector: its smallest id, hash, row count and quantized values.
POINT_COLUMNS = ("node", "digest", "copies", "vector")

_NEAREST_CELLS_TYPE = "array<struct<cosine: double, cell: long, in_core: boolean>>"


@dataclass(frozen=True)
class CellTree:
    """K-means tree configuration. Each fit samples at most about ``branching * sample_per_centroid`` vectors."""

    probes: int = 5
    cell_rows: int = 1024
    branching: int = 1024
    sample_per_centroid: int = 24
    iterations: int = 6
    block_rows: int = 4096
    clique_rows: int = 256


def normalize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert nonzero vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = (
        flatten_with_lengths(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assign_cells(points: DataFrame, threshold: float, tree: CellTree) -> DataFrame:
    """Add the ``tree.probes`` nearest ``cells`` and a ``clique`` column to materialized rows of ``POINT_COLUMNS``.

    A cell's core holds the vectors within half the match distance of its centroid, allowing for quantization
    error, so they all match each other. If a core has more than ``tree.clique_rows`` vectors, their ``clique`` is
    set to its cell id.
    """
    n_leaves = max(points.count() * tree.probes / tree.cell_rows, 2)
    depth = math.ceil(math.log(n_leaves, tree.branching))
    assigned = points.withColumn("cells", array(size("vector").cast("long")))
    for level in range(depth):
        members = assigned.select(*POINT_COLUMNS, explode("cells").alias("cell"))
        rows_per_leaf = tree.cell_rows / tree.probes if level == 0 else tree.cell_rows
        ranked = _rank_children(members, rows_per_leaf, depth - level, threshold, tree)
        if level > 0:
            top_cells = F.slice(
                sort_array(flatten(collect_list("nearest")), asc=False), 1, tree.probes
            )
            ranked = ranked.groupBy(*POINT_COLUMNS).agg(top_cells.alias("nearest"))
        clique = array_min(F.filter("nearest", lambda child: child["in_core"])["cell"])
        assigned = materialize(
            ranked.withColumns({"cells": col("nearest.cell"), "clique": clique}).drop(
                "nearest"
            )
        )
    return assigned


def spherical_kmeans(
    points: np.ndarray, n_clusters: int, iterations: int, max_cosine: float
) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids to shuffled unit vectors, with pairwise similarity below ``max_cosine``.

    Without this separation, a large group of near-duplicates would get many centroids and be split across cells.
    """
    centroids = points[:n_clusters]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroid(points, centroids), points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        updated = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = updated[~np.tril(updated @ updated.T >= max_cosine, -1).any(axis=1)]
    return centroids


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, len(points) // 2048 + 1)
    return np.concatenate([(block @ centroids.T).argmax(axis=1) for block in blocks])


def _rank_children(
    members: DataFrame,
    rows_per_leaf: float,
    remaining_levels: int,
    threshold: float,
    tree: CellTree,
) -> DataFrame:
    """Split each cell and list each member's ``nearest`` child cells. ``remaining_levels`` includes this split."""
    core_radius = chord_distance(threshold) / 2

    def fit_centroids(sample: pa.Table) -> pa.Table:
        points = normalize_vectors(sample.sort_by("ticket")["vector"])
        centroids = spherical_kmeans(
            points, sample["children"][0].as_py(), tree.iterations, threshold
        )
        assignments = _nearest_centroid(points, centroids)
        in_core = (
            chord_distance(np.einsum("ij,ij->i", points, centroids[assignments]))
            + quantization_error_bounds(points)
            <= core_radius
        )
        core_rows = (
            np.bincount(assignments, in_core, len(centroids))
            * sample["rows"][0].as_py()
            / len(sample)
        )
        model = {
            "centroids": [centroids.ravel()],
            "crowded": [core_rows > tree.clique_rows],
        }
        return pa.table(
            {"cell": sample["cell"][:1], "blocks": sample["blocks"][:1], **model}
        )

    def find_nearest_children(block: pa.Table, model: pa.Table) -> pa.Table:
        has_large_core = flatten_with_lengths(model["crowded"])[0]
        centroids = flatten_with_lengths(model["centroids"])[0].reshape(
            len(has_large_core), -1
        )
        points = normalize_vectors(block["vector"]) if len(block) else centroids[:0]
        cosines = points @ centroids.T
        n_probes = min(tree.probes, len(centroids))
        children = np.argpartition(-cosines, n_probes - 1, axis=1)[:, :n_probes]
        top_cosines = np.take_along_axis(cosines, children, axis=1).ravel()
        children = children.ravel()
        cells = model["cell"][0].as_py() * tree.branching + children
        in_core = (
            chord_distance(top_cosines)
            + np.repeat(quantization_error_bounds(points), n_probes)
            <= core_radius
        )
        fields = {
            "cosine": top_cosines,
            "cell": cells,
            "in_core": has_large_core[children] & in_core,
        }
        entries = pa.StructArray.from_arrays(fields.values(), list(fields))
        nearest = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * n_probes, entries
        )
        return block.select(POINT_COLUMNS).append_column("nearest", nearest)

    row_count = count("*")
    sample_key = lottery("node", "cell")
    cell_stats = members.groupBy("cell").agg(
        row_count.alias("rows"),
        least(
            ceil(F.pow(row_count / rows_per_leaf, 1 / remaining_levels)),
            lit(tree.branching),
        ).alias("children"),
        ceil(row_count / tree.block_rows).alias("blocks"),
        F.min(sample_key).alias("lowest_ticket"),
    )
    members_with_stats = members.join(prepare_lookup(cell_stats), "cell")
    is_sampled = (sample_key - col("lowest_ticket")) * col("rows") < col(
        "children"
    ) * tree.sample_per_centroid
    samples = (
        members_with_stats.filter(is_sampled)
        .withColumn("ticket", sample_key)
        .groupBy("cell")
    )
    models = samples.applyInArrow(
        fit_centroids,
        "cell long, blocks long, centroids array<double>, crowded array<boolean>",
    )

    blocks = members_with_stats.select(
        "cell", pmod(xxhash64("node"), "blocks").alias("block"), *POINT_COLUMNS
    )
    schema = f"node long, digest long, copies long, vector array<byte>, nearest {_NEAREST_CELLS_TYPE}"
    block_models = _replicate_per_block(materialize(models))
    return (
        blocks.groupBy("cell", "block")
        .cogroup(block_models.groupBy("cell", "block"))
        .applyInArrow(find_nearest_children, schema)
    )


def _replicate_per_block(models: DataFrame) -> DataFrame:
    """Replicate each cell's row once per block, in two stages so no single task writes all copies for a large cell."""
    step = ceil(sqrt("blocks"))
    last_block = col("blocks") - 1
    block_ranges = models.withColumn(
        "first", explode(sequence(lit(0), last_block, step))
    ).repartition("cell", "first")
    return block_ranges.withColumn(
        "block", explode(sequence("first", least(col("first") + step - 1, last_block)))
    )
