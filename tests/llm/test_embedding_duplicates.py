"""Tests that cover tree traversal finds exactly the same pairs as brute-force cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelforge.llm.cover_tree import (
    CoverTree,
    find_linked_node_pairs,
    cosine_to_euclidean,
)
from panelforge.llm.embedding_duplicates import cluster_embeddings
from panelforge.sources import scratch
from tests.llm.corpus import sort_rows, reference_components, table

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_embeddings(n_points, n_dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, n_dimensions))[rng.integers(12, size=n_points)]
    noise_scale = rng.choice([0, 0.01, 0.3, 2], size=(n_points, 1))
    points = centres + noise_scale * rng.normal(size=(n_points, n_dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("n_dimensions", [2, 8, 64])
@pytest.mark.parametrize("min_cosine", [0.2, 0.9, 0.999])
def test_finds_each_similar_pair_exactly_once(n_dimensions, min_cosine):
    points = make_clustered_embeddings(500, n_dimensions)
    left, right = (
        CoverTree.build(ids, points[ids], cosine_to_euclidean(min_cosine))
        for ids in (np.arange(300), np.arange(200, 500))
    )
    for node in left.nodes:
        node_points = left.points[node["start"] : node["stop"]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(node["radius"])

    match_counts = np.zeros((300, 300), int)
    n_node_pairs = 0
    for left_indices, right_indices in find_linked_node_pairs(left, right, min_cosine):
        n_node_pairs += len(left_indices)
        for left_node, right_node in zip(
            left.nodes[left_indices], right.nodes[right_indices], strict=True
        ):
            match_counts[
                left_node["start"] : left_node["stop"],
                right_node["start"] : right_node["stop"],
            ] += 1
    assert (match_counts == (left.points @ right.points.T >= min_cosine)).all()
    assert n_node_pairs < match_counts.sum() / 2


def test_clusters_skewed_input_with_multiple_upper_tree_levels(spark):
    points = np.vstack(
        [
            make_clustered_embeddings(400, 6),
            np.repeat(make_clustered_embeddings(1, 6, seed=1), 200, axis=0),
        ]
    )
    adjacency = (points @ points.T >= 0.9) & ~np.eye(600, dtype=bool)
    components = reference_components(range(600), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in components.items()
    ]
    rows = [(n, (point * (1 + n % 3)).tolist()) for n, point in enumerate(points)]
    actual_df = cluster_embeddings(table(spark, rows, SCHEMA), cell_size=60)
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_clusters_uniform_vectors_exactly_with_bounded_row_size(spark, monkeypatch):
    original_save_table = scratch.save_table
    avg_row_bytes = []

    def save_and_record_row_size(*args):
        saved_df = original_save_table(*args)
        arrow_table = saved_df.toArrow()
        avg_row_bytes.append(arrow_table.nbytes / max(1, arrow_table.num_rows))
        return saved_df

    monkeypatch.setattr(scratch, "save_table", save_and_record_row_size)
    rng = np.random.default_rng(2)
    points = np.tile(rng.normal(size=(1000, 64)), (2, 1)) + rng.normal(
        0, 0.33, (2000, 64)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (points @ points.T >= 0.9) & ~np.eye(2000, dtype=bool)
    components = reference_components(range(2000), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in components.items()
    ]
    actual_df = cluster_embeddings(
        table(spark, list(enumerate(points.tolist())), SCHEMA), cell_size=400
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert max(avg_row_bytes) < 10_000


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [np.nan, 0, 0, 0],
        [np.inf, 0, 0, 0],
    ] * 2
    rows = [
        (1, [1.0, 0, 0, 0]),
        (1, [-1.0, 0, 0, 0]),
        (None, [1.0, 0, 0, 0]),
        (4, [1.0, 0, 0]),
    ]
    rows += [
        (2, [9.0, 3, 3, 1]),
        (3, [8.99, -3, -3, -1]),
        (5, [0, 1e300, 0, 0]),
        (6, [0, 1e-300, 0, 0]),
    ]
    rows += list(enumerate(invalid_vectors, 10))
    expected = [
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)] + [
        (n, 0, n, True) for n in (3, 4, *range(10, 22))
    ]
    embeddings_df = table(spark, rows, SCHEMA).withColumns(
        {"id": lit(0), "n_links": lit("x")}
    )
    assert sort_rows(cluster_embeddings(embeddings_df).collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).count() == 0
