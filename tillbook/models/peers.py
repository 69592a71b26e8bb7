"""Cluster stores into peer groups by their sales mix across divisions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_distinct,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tillbook.functions.amounts import ratio, sum_columns
from tillbook.functions.parsing import parse_amount
from tillbook.operators.joins import aggregate_for_join
from tillbook.operators.ordering import with_dense_index
from tillbook.workspace import materialize

_MAX_INIT_ATTEMPTS = 20


def assign_peer_groups(raw_sales: DataFrame, n_groups: int = 4) -> DataFrame:
    """Cluster stores with k-means, iterating until every store is assigned to its nearest centroid.

    Each group is labelled with its smallest store code. Fewer than ``n_groups`` groups are returned only if there
    are fewer distinct sales mixes. Mixes are stored as sparse vectors, so any number of divisions is supported.
    """
    sales = raw_sales.select(
        "store_code", "div", parse_amount(col("netsales")).alias("netsales")
    )
    totals = materialize(
        sales.dropna()
        .filter("netsales > 0")
        .groupBy("store_code", "div")
        .agg(*sum_columns(["netsales"]))
    )
    share = ratio(
        col("netsales"), F.sum("netsales").over(Window.partitionBy("store_code"))
    )
    shares = materialize(with_dense_index(totals, "div").withColumn("share", share))

    members = shares.join(_fit_clusters(shares, n_groups), "store_code")
    clusters = members.groupBy("cluster").agg(
        F.min("store_code").alias("peer_group"),
        count_distinct("store_code").cast("int").alias("group_size"),
    )
    return _with_centroid_distance(
        materialize(members.join(broadcast(clusters), "cluster"))
    )


def _fit_clusters(shares: DataFrame, n_groups: int) -> DataFrame:
    """Assign each store a ``cluster``, retrying with a new seed if any cluster is empty."""
    mix = sort_array(collect_list(struct("slot", "share")))
    stores = materialize(shares.groupBy("store_code").agg(mix.alias("mix")))
    n_clusters = stores.select("mix").distinct().limit(n_groups).count()
    if n_clusters < 2:
        return stores.select("store_code", F.size("mix").alias("cluster"))
    n_features = shares.agg(F.max("slot") + 1).first()[0]
    features = stores.select(
        "store_code",
        _sparse_vector(n_features, col("mix.slot"), col("mix.share")).alias("features"),
    )
    for seed in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            predictionCol="cluster",
            k=n_clusters,
            initSteps=n_clusters,
            tol=1e-12,
            maxIter=100_000,
            seed=seed,
        )
        model = kmeans.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features).drop("features")
    raise RuntimeError(
        f"found no split into {n_clusters} groups in {_MAX_INIT_ATTEMPTS} starts"
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON (type 0 means sparse), since Spark has no built-in function for it."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()])
    return from_json(
        to_json(struct(vector.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _with_centroid_distance(members: DataFrame) -> DataFrame:
    """Compute each store's Euclidean distance to its centroid, treating divisions it does not sell as zero shares."""
    centroids = aggregate_for_join(
        members,
        ["cluster", "slot"],
        expr("sum(share) / max(group_size)").alias("centre"),
    )
    # Use decimals so the terms for a store's divisions can be subtracted exactly from the centroid's squared norm.
    squared_norm = expr("sum(CAST(centre * centre AS decimal(26, 24)))")
    squared_norms = centroids.groupBy("cluster").agg(squared_norm.alias("whole"))
    by_store = members.join(centroids, ["cluster", "slot"]).groupBy(
        "cluster", "store_code", "peer_group", "group_size"
    )
    store_stats = by_store.agg(
        *sum_columns(["netsales"]),
        expr("sum(pow(share - centre, 2)) AS own"),
        squared_norm.alias("covered"),
    )
    distance = expr("sqrt(own + (whole - covered)) AS distance")
    return store_stats.join(broadcast(squared_norms), "cluster").select(
        "store_code", "netsales", "peer_group", "group_size", distance
    )
