"""Spark ML k-means over array columns, with reproducible results and no empty clusters."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from panelforge.functions.arrays import l2_norm
from panelforge.sources.scratch import materialize

_MAX_ITERATIONS = 100
_ENTRIES_PER_TASK = 2_000_000


def k_means(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Cluster rows by the ``vector`` array, adding ``cluster`` and ``distance`` to the centroid.

    Produces ``k`` non-empty clusters, or one per distinct vector if there are fewer. Spark ML
    samples initial centroids per partition, so rows are repartitioned and sorted by their unique
    ``key``: the same seed then gives the same clusters regardless of input partitioning.
    """
    df = materialize(df, "vectors")
    n_entries = df.agg(F.sum(size("vector"))).first()[0]
    if not n_entries:
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    n_partitions = math.ceil(n_entries / _ENTRIES_PER_TASK)
    features_col = array_to_vector("vector").alias("_point")
    # The block solver fails when there are fewer distinct vectors than clusters.
    estimator = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, solver="row")
    estimator.setFeaturesCol("_point").setPredictionCol("cluster")
    model = estimator.fit(
        df.repartition(n_partitions, key).sortWithinPartitions(key).select(features_col)
    )
    return fill_empty_clusters(
        model.transform(df.select("*", features_col)).drop("_point"), k
    )


def fill_empty_clusters(assigned_df: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster with the vector farthest from its centroid, and add ``distance``."""
    while True:
        distances_df = materialize(_with_distance(assigned_df), "clusters")
        used_clusters = distances_df.agg(collect_set("cluster")).first()[0]
        empty_clusters = sorted(set(range(k)) - set(used_clusters))
        if not empty_clusters:
            return distances_df
        cluster_stats_df = distances_df.groupBy("cluster").agg(
            count_distinct("vector").alias("n_vectors"),
            F.max(struct("distance", xxhash64("vector").alias("content"))).alias(
                "farthest"
            ),
        )
        farthest = (
            cluster_stats_df.filter("n_vectors > 1").agg(F.max("farthest")).first()[0]
        )
        if farthest is None:
            return distances_df
        is_farthest = xxhash64("vector") == farthest["content"]
        cluster = when(is_farthest, empty_clusters[0]).otherwise(col("cluster"))
        assigned_df = distances_df.drop("distance").withColumn("cluster", cluster)


def _with_distance(assigned_df: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias(
        "_mean"
    )
    centroids_df = broadcast(
        assigned_df.groupBy("cluster").agg(centroid)
    )  # At most k rows.
    distance = l2_norm(zip_with("vector", "_mean", lambda x, mean: x - mean))
    return (
        assigned_df.join(centroids_df, "cluster")
        .withColumn("distance", distance)
        .drop("_mean")
    )
