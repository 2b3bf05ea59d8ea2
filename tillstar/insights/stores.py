"""Store similarity and clustering by product category mix and hourly traffic."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    lit,
    posexplode,
    sqrt,
    when,
    zip_with,
)

from tillstar.concurrency import run_concurrently
from tillstar.functions.calendar import HOURS_PER_DAY
from tillstar.model.star import Star
from tillstar.operators.neighbours import nearest_neighbours
from tillstar.sources.scratch import checkpoint_dataframe

# Round shares to this many decimal places so floating-point noise does not make equal profiles distinct.
_SHARE_DIGITS = 9


@dataclass(frozen=True)
class TrafficClusters:
    """Each store's cluster and distance to its centroid, and each cluster's mean hourly traffic profile."""

    stores: DataFrame
    profiles: DataFrame


def _build_store_profiles(
    lines_df: DataFrame, column_name: str, values: Sequence, min_lines: int
) -> DataFrame:
    """Build a ``vector`` of line shares, one per value, for each store with at least ``min_lines`` lines."""
    counts = [
        F.sum(when(col(column_name) == value, col("count")).otherwise(0))
        for value in values
    ]
    shares = [F.round(count / F.sum("count"), _SHARE_DIGITS) for count in counts]
    counts_by_store = (
        lines_df.groupBy("store_id", column_name).count().groupBy("store_id")
    )
    profiles_df = counts_by_store.agg(
        F.sum("count").alias("lines"),
        array(*shares).cast("array<double>").alias("vector"),
    )
    return checkpoint_dataframe(profiles_df.filter(col("lines") >= min_lines))


def find_menu_peers(star: Star, peers: int = 5, min_lines: int = 50) -> DataFrame:
    """Find each store's nearest neighbours by Euclidean distance between per-category line shares."""
    categories = sorted(
        row.category for row in star.products.select("category").distinct().collect()
    ) or [None]
    profiles_df = _build_store_profiles(
        star.lines("category").dropna(subset=["category"]),
        "category",
        categories,
        min_lines,
    )
    neighbours_df = nearest_neighbours(
        profiles_df.select(col("store_id").alias("id"), "vector"),
        len(categories),
        peers,
    )
    return neighbours_df.withColumnsRenamed({"id": "store_id", "peer": "peer_id"})


def traffic_types(
    star: Star, clusters: int = 4, min_lines: int = 50, restarts: int = 4
) -> TrafficClusters:
    """Cluster stores by hourly line share, keeping the lowest-cost result of several k-means runs."""
    profiles_df = _build_store_profiles(
        star.lines(), "order_hour", range(HOURS_PER_DAY), min_lines
    )
    clustered_df = _assign_clusters(profiles_df, clusters, restarts)
    centroid = array(*[avg(col("vector")[hour]) for hour in range(HOURS_PER_DAY)])
    centroids_df = checkpoint_dataframe(
        clustered_df.groupBy("cluster_id").agg(
            F.count("*").alias("stores"), centroid.alias("mean")
        )
    )
    squared_diffs = zip_with(
        "vector", "mean", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return TrafficClusters(
        stores=clustered_df.join(centroids_df, "cluster_id").select(
            "store_id", "lines", "cluster_id", distance.alias("distance")
        ),
        profiles=centroids_df.select(
            "cluster_id", "stores", posexplode("mean").alias("order_hour", "line_share")
        ),
    )


def _assign_clusters(profiles_df: DataFrame, clusters: int, restarts: int) -> DataFrame:
    # K-means fails to initialise with too few distinct profiles, so give each its own cluster in that case.
    distinct_vectors = sorted(
        row.vector for row in profiles_df.select("vector").distinct().take(clusters + 1)
    )
    if len(distinct_vectors) <= clusters:
        centroids = lit(distinct_vectors).cast("array<array<double>>")
        return profiles_df.withColumn(
            "cluster_id", array_position(centroids, col("vector")) - 1
        )
    features_df = profiles_df.withColumn("features", array_to_vector("vector"))
    estimators = [
        KMeans(k=clusters, initSteps=clusters, seed=seed, maxIter=100, tol=1e-9)
        for seed in range(restarts)
    ]
    models = run_concurrently(
        profiles_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    non_empty_clusters = [
        cluster for cluster, size in enumerate(best_model.summary.clusterSizes) if size
    ]
    cluster_id = array_position(lit(non_empty_clusters), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *profiles_df.columns, cluster_id.alias("cluster_id")
    )
