"""Near-duplicate detection by embedding cosine similarity within k-means cells (based on Abbas et al. 2023)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillbook.llm.batches import concat_ranges, flatten_with_lengths
from tillbook.llm.forest import UnionFind
from tillbook.llm.rounded_vectors import (
    chord_distance,
    quantize_vector,
    quantization_error_bounds,
)
from tillbook.llm.vector_cells import (
    POINT_COLUMNS,
    CellTree,
    assign_cells,
    normalize_vectors,
)
from tillbook.operators.components import find_connected_components
from tillbook.operators.joins import aggregate_for_join, prepare_lookup
from tillbook.workspace import materialize

# Group id (the ``party`` column) for the vectors in a cell that belong to no clique.
_NO_CLIQUE = -1
_MATMUL_BATCH_ROWS = 256


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, tree: CellTree = CellTree()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each row of ``vec_id`` and ``embedding``.

    Two vectors that share a cell are linked if their double-precision cosine similarity is at least ``threshold``.
    Each vector is assigned to several cells, so few similar pairs are missed. ``n_links`` counts a row's direct
    links. In each connected component, the row with the smallest id (``component_id``) is marked as kept.

    Identical vectors are deduplicated before comparison. A dense cluster of near-duplicates is known to be a clique
    without pairwise comparison, and any other large cell is split into block pairs across many tasks. A task emits
    a count and one link per vector, never the pairs. Vectors are quantized to bytes for the shuffle; full vectors
    are fetched only for pairs close enough to the threshold that quantization error could change the result.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked; nor are two of
    different lengths. Duplicate rows link to each other, different vectors with the same id may share their links,
    and rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    vector = when(_is_finite_nonzero(col("embedding")), col("embedding"))
    vectors = embeddings.select(
        col("vec_id").cast("long"), vector.alias("vector")
    ).dropna(subset="vec_id")
    vectors = vectors.withColumn("identity", _hash_vector("vector")).withColumn(
        "digest", col("identity")[0]
    )
    grouped = vectors.dropna().groupBy(
        "identity", "digest", quantize_vector("vector").alias("vector")
    )
    points = materialize(
        grouped.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )

    assignments = assign_cells(points, threshold, tree)
    tile_links = _links_within_tiles(
        _build_tiles(assignments, tree.block_rows), vectors.dropna(), threshold
    )
    links = materialize(tile_links.union(_links_within_cliques(assignments)))
    point_components = (
        points.select("identity", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(find_connected_components(links.select("node", "root")), "node", "left")
    )
    component_id = coalesce("root", "node", "vec_id")
    return (
        vectors.select("vec_id", "identity")
        .join(point_components, "identity", "left")
        .select(
            "vec_id",
            (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
            component_id.alias("component_id"),
            (col("vec_id") == component_id).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _hash_vector(vector_col: str) -> Column:
    """Return a 128-bit hash of a vector for use as a join key."""
    return array(xxhash64(vector_col), xxhash64(lit(1), vector_col))


def _links_within_cliques(assignments: DataFrame) -> DataFrame:
    members = assignments.select("clique", "node", "copies").dropna()
    cliques = aggregate_for_join(
        members, ["clique"], F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(cliques, "clique").selectExpr(
        "node", "size - copies AS links", "root"
    )


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into blocks by clique and build a ``tile`` for every block pair not within the same clique."""
    group_id = coalesce("clique", lit(_NO_CLIQUE))
    members = assignments.withColumn("party", group_id).withColumn(
        "cell", explode("cells")
    )
    groups = members.groupBy("cell", "party").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    peer_group = struct(
        col("party").alias("rival"), col("blocks").alias("rival_blocks")
    )
    groups_with_peers = groups.withColumn(
        "rivals", collect_list(peer_group).over(Window.partitionBy("cell"))
    )

    block = array("party", pmod(xxhash64("node"), "blocks"))
    peer_block = array("rival", "rival_block")
    return (
        members.join(prepare_lookup(groups_with_peers), ["cell", "party"])
        .select("*", inline("rivals"))
        .filter((col("party") == _NO_CLIQUE) | (col("party") != col("rival")))
        .withColumn("rival_block", explode(sequence(lit(0), col("rival_blocks") - 1)))
        .select(
            "cell",
            concat(least(block, peer_block), greatest(block, peer_block)).alias("tile"),
            (block <= peer_block).alias("is_left"),
            (block >= peer_block).alias("is_right"),
            *POINT_COLUMNS,
            F.filter("cells", lambda cell: cell < col("cell")).alias("earlier_cells"),
        )
    )


def _links_within_tiles(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Link pairs using quantized vectors, then recheck borderline pairs against the full-precision ``vectors``."""

    def compare_tiles(members: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *members.schema,
                *StructType.fromDDL("links long, root long, in_doubt boolean"),
            ]
        )
        return members.groupBy("cell", "tile").applyInArrow(
            lambda tile: _compare_tile(tile, threshold), schema
        )

    columns = ["node", "links", "root"]
    join_keys = ["node", "digest"]
    borderline_row = when(col("in_doubt"), struct(*tiles.columns))
    first_pass = materialize(
        compare_tiles(tiles).select(*columns, borderline_row.alias("doubt"))
    )
    borderline = first_pass.filter("doubt IS NOT NULL").select("doubt.*")
    full_vectors = vectors.selectExpr(
        "vec_id AS node", "digest", "vector AS full_vector"
    )
    lookup = full_vectors.join(
        prepare_lookup(borderline.select(*join_keys).distinct()), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return first_pass.select(*columns).union(
        compare_tiles(borderline.join(lookup.hint("merge"), join_keys)).select(*columns)
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find links between two blocks, which may be the same. A pair is counted only in its first shared cell.

    If ``full_vector`` is present, only the pairs that would otherwise be flagged as borderline can be linked. Dot
    products of quantized vectors are integers, so all tasks agree on which pairs these are.
    """
    vectors = (
        flatten_with_lengths(tile["vector"])[0]
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    norms = np.linalg.norm(vectors, axis=1)
    error_bounds = quantization_error_bounds(vectors / norms[:, None])
    max_distance = chord_distance(threshold)
    min_cosine = 1 - (max_distance + 2 * error_bounds.max()) ** 2 / 2
    full_vectors = (
        normalize_vectors(tile["full_vector"])
        if "full_vector" in tile.column_names
        else None
    )

    copies = tile["copies"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(tile["is_right"].to_numpy())
    right_vectors = vectors[right_rows].T
    earlier_cells = _pad_with_unique_sentinels(tile["earlier_cells"])

    union_find = UnionFind(tile["node"].to_numpy())
    link_counts = np.zeros(len(tile))
    is_borderline = np.zeros(len(tile), bool)
    for batch_rows in np.array_split(
        left_rows, len(left_rows) // _MATMUL_BATCH_ROWS + 1
    ):
        cosines = (
            vectors[batch_rows]
            @ right_vectors
            / np.outer(norms[batch_rows], norms[right_rows])
        )
        candidates = np.nonzero(cosines >= min_cosine)
        left = batch_rows[candidates[0]]
        right = right_rows[candidates[1]]
        is_canonical_pair = (left < right) | ~is_left[right]
        right_cells = earlier_cells[:, right]
        for cells in earlier_cells:
            is_canonical_pair &= (cells[left] != right_cells).all(axis=0)

        margin = max_distance - chord_distance(cosines[candidates])
        max_error = error_bounds[left] + error_bounds[right]
        needs_recheck = is_canonical_pair & (np.abs(margin) <= max_error)
        if full_vectors is None:
            is_linked = is_canonical_pair & (margin > max_error)
            is_borderline[left[needs_recheck]] = is_borderline[right[needs_recheck]] = (
                True
            )
        else:
            is_linked = needs_recheck & (
                (full_vectors[batch_rows] @ full_vectors[right_rows].T)[candidates]
                >= threshold
            )
        left, right = left[is_linked], right[is_linked]
        link_counts += np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        union_find.link(left, right)

    results = {
        "links": link_counts.astype(np.int64),
        "root": union_find.smallest_ids(),
        "in_doubt": is_borderline,
    }
    return pa.table(dict(zip(tile.column_names, tile.columns)) | results).filter(
        (link_counts > 0) | is_borderline
    )


def _pad_with_unique_sentinels(cell_lists: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one column per list, each padded with its own unique negative sentinel."""
    cells, lengths = flatten_with_lengths(cell_lists)
    padded = np.tile(-1 - np.arange(len(lengths)), (lengths.max(), 1))
    padded[concat_ranges(lengths), np.repeat(np.arange(len(lengths)), lengths)] = cells
    return padded
