"""Connected components of documents, labeled by minimum id. Edges never reach the driver."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from panelforge.operators.components import connected_components
from panelforge.operators.joins import join_skewed_groups
from panelforge.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component_id`` for every node in an edge list of two long columns.

    Each task first contracts a bounded partition of the edges into star graphs. Stars from
    different tasks that share a node are then merged by distributed contraction.
    """
    edges = materialize(edges.toDF("source", "target"), "links")
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    stars = edges.repartition(n_tasks).mapInArrow(
        _contract_to_stars, "id long, component_id long"
    )
    if n_tasks == 1:
        return materialize(stars, "components")

    star_edges = stars.selectExpr(
        "string(id) AS source", "string(component_id) AS target"
    )
    merged = connected_components(star_edges, max_remaining_edges=0)
    nodes = materialize(merged.selectExpr("bigint(node) AS id", "component"), "nodes")
    labels = nodes.groupBy("component").agg(
        F.min("id").alias("component_id"), count("*").alias("size")
    )
    labeled = join_skewed_groups(
        nodes, materialize(labels, "names"), ["component"], "size"
    )
    return materialize(labeled.select("id", "component_id"), "components")


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept`` by ``id``. Unmatched rows are kept as singletons."""
    joined = df.join(components, "id", "left")
    labeled = joined.withColumn("component_id", coalesce("component_id", "id"))
    return labeled.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root (the smallest node in its component) after adding the given edges."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        ids, endpoints = np.unique(np.hstack(edge_arrays).ravel(), return_inverse=True)
        roots = union_find(np.arange(len(ids)), *endpoints.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})
