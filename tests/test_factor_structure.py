"""Tests for factor return layouts, principal components and clustering."""

import json

import numpy as np
import pandas as pd
import pytest

from panelforge import Settings
from panelforge.models.clustering import fill_empty_clusters, k_means
from panelforge.models.decomposition import principal_components
from panelforge.plans.factors import layouts, regimes, structure
from panelforge.plans.inputs import Inputs
from panelforge.sources.literals import literal_table
from tests.building import (
    month_end,
    raw_table,
    collect_sorted_rows,
    to_pandas,
    write_inputs,
)
from tests.comparing import run_statement


@pytest.fixture(scope="module")
def matrix(market_dir):
    returns = run_statement("clean_factor_returns", market_dir).to_pandas()
    return returns.set_index(["date", "factor_name"])["return"].unstack()


def assert_clustering_quality(points, labels, distances, k, min_converged_fraction):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(1, k + 1)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[np.arange(len(points)), labels - 1]
    assert set(labels) == set(range(1, k + 1))
    np.testing.assert_allclose(distances, assigned_distances, atol=1e-9)
    assert (
        assigned_distances <= centroid_distances.min(axis=1) + 1e-12
    ).mean() >= min_converged_fraction
    assert (assigned_distances**2).sum() <= 0.8 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_wide_table_matches_return_matrix(spark, market_dir, tmp_path, matrix):
    wide = to_pandas(layouts.factor_wide_table(spark, market_dir, str(tmp_path)))
    column_mapping = json.loads(
        (tmp_path / "factor_wide_table" / layouts.COLUMNS_FILE).read_text()
    )
    restored = wide.set_index("date").rename(columns=column_mapping)
    pd.testing.assert_frame_equal(
        restored, matrix, check_like=True, check_names=False, check_exact=True
    )


def test_rerun_overwrites_wide_table_and_pivot_enforces_max_width(spark, tmp_path):
    for width in (1001, 2):
        rows = [(f"f{n}", month_end(1 + (n == 0)), n) for n in range(width)]
        data_dir = write_inputs(
            tmp_path / "in", factor_monthly=raw_table("name,date,ret", rows)
        )
        layouts.factor_wide_table(spark, data_dir, str(tmp_path))
        assert pd.read_parquet(tmp_path / "factor_wide_table").shape == (2, width + 1)
    with pytest.raises(ValueError, match="factor_return_grid"):
        layouts.pivot_returns(Inputs(spark, data_dir).factor_returns(), max_width=1)


@pytest.fixture
def many_factors(tmp_path):
    rows = [(f"f{n:04d}", month_end(1 + n % 2), n) for n in range(5001)]
    return write_inputs(
        tmp_path / "in", factor_monthly=raw_table("name,date,ret", rows)
    )


def assert_pivot_values(wide):
    indices = np.arange(5001)
    assert list(wide.columns) == ["date", *(f"f{n:04d}" for n in indices)]
    expected = [np.where(indices % 2 == month, indices, np.nan) for month in (0, 1)]
    np.testing.assert_array_equal(
        wide.set_index("date").sort_index().to_numpy(), expected
    )


def test_high_cardinality_pivot_leaves_session_config_unchanged(spark, many_factors):
    original_conf = spark.conf.getAll
    assert_pivot_values(to_pandas(layouts.factor_pivot(spark, many_factors)))
    assert spark.conf.getAll == original_conf


def test_high_cardinality_pivot_is_written_as_single_table(
    spark, many_factors, tmp_path
):
    assert_pivot_values(
        to_pandas(layouts.factor_wide_table(spark, many_factors, str(tmp_path)))
    )
    assert_pivot_values(pd.read_parquet(tmp_path / "factor_wide_table"))


def test_pivot_handles_colliding_and_special_factor_names(spark, tmp_path):
    names = ["size", "Size", "size ", "date", "a.b", "a`b", "\N{INCREMENT}", "x" * 300]
    rows = [(name, "2020-01-31", index) for index, name in enumerate(names)]
    wide_df = layouts.factor_pivot(
        spark, write_inputs(tmp_path, factor_monthly=raw_table("name,date,ret", rows))
    )
    assert wide_df.select("size").first()[0] == 0
    assert sorted(wide_df.select(*wide_df.columns[1:]).first()) == list(
        range(len(names))
    )


def test_read_market_returns_only_requested_market(spark, tmp_path):
    markets = ["home", "Home", "home ", "a/b", "now", "NA"]
    rows = [
        (m, "ew", f, month_end(t), t * len(f))
        for m in markets
        for f in ("a", "bb")
        for t in (1, 2)
    ]
    data_dir = write_inputs(
        tmp_path, factor_markets=raw_table("market,weighting,name,date,ret", rows)
    )
    settings = Settings(short_window=1, long_window=2)
    features_df = regimes.regime_features_by_market(
        spark, data_dir, str(tmp_path), settings
    )
    assert collect_sorted_rows(features_df, "market") == [
        (market,) for market in sorted(markets[:-1])
    ]
    for market in ("Home", "now"):
        market_df = regimes.read_market(
            spark, str(tmp_path / "regime_features_by_market"), market, "ew"
        )
        assert collect_sorted_rows(market_df, "market") == [(market,)]


def test_principal_components_match_numpy_svd(spark, market_dir, matrix):
    singular_vectors, singular_values, _ = np.linalg.svd(
        (matrix - matrix.mean()).fillna(0), full_matrices=False
    )
    result = to_pandas(
        structure.factor_principal_components(spark, market_dir)
    ).sort_values("date")
    assert set(result["component"]) == {1, 2, 3}
    for component, rows in result.groupby("component"):
        vector = singular_vectors[:, component - 1]
        assert list(rows["date"]) == list(matrix.index)
        np.testing.assert_allclose(
            rows["score"], vector * np.sign(max(vector, key=abs)), atol=1e-7
        )
        np.testing.assert_allclose(
            rows["variance_share"],
            singular_values[component - 1] ** 2 / (singular_values**2).sum(),
        )


@pytest.mark.parametrize("n_dates", [2, 400])
def test_zero_variance_components_are_dropped(spark, tmp_path, n_dates):
    amplitudes = {"swinging": 1, "mirrored": -2, "constant": 0}
    rows = [
        (f, month_end(t), 0.1 + amplitude * (-1) ** t)
        for f, amplitude in amplitudes.items()
        for t in range(n_dates)
    ]
    data_dir = write_inputs(tmp_path, factor_monthly=raw_table("name,date,ret", rows))
    assert collect_sorted_rows(
        structure.factor_principal_components(spark, data_dir)
    ) == [
        (1, month_end(t), pytest.approx((-1) ** t / n_dates**0.5), pytest.approx(1))
        for t in range(n_dates)
    ]


def test_iterative_pca_matches_direct_solver(spark):
    vectors = np.random.default_rng(4).normal(size=(30, 150)) * np.arange(30)[:, None]
    df = literal_table(
        spark, [(vector,) for vector in vectors.tolist()], "vector array<double>"
    )
    direct, iterative = (
        principal_components(df, 150, 3, limit) for limit in (150, 149)
    )
    assert len(direct) == 3
    for expected, actual in zip(direct, iterative, strict=True):
        assert expected.variance_share == pytest.approx(actual.variance_share)
        np.testing.assert_allclose(expected.direction, actual.direction, atol=1e-7)


def test_factor_clusters(spark, market_dir, matrix):
    result = to_pandas(structure.factor_clusters(spark, market_dir)).sort_values(
        "factor_name"
    )
    eligible = matrix.loc[:, (matrix.count() >= 24) & (matrix.nunique() > 1)]
    centered = (eligible - eligible.mean()).fillna(0).to_numpy().T
    assert list(zip(result["factor_name"], result["n_obs"])) == list(
        eligible.count().items()
    )
    assert list(result["cluster_id"].drop_duplicates()) == list(range(1, 9))
    points = centered / np.linalg.norm(centered, axis=1, keepdims=True)
    assert_clustering_quality(
        points, result["cluster_id"].to_numpy(), result["distance"], 8, 0.95
    )


def test_regime_states(spark, market_dir):
    features = run_statement("factor_regime_features", market_dir).to_pandas()
    features = features.set_index("date").sort_index()
    result = to_pandas(structure.regime_states(spark, market_dir)).sort_values("date")
    assert list(result["date"]) == list(features.index)
    assert (
        result.groupby("state_id")["factor_volatility_12m"]
        .mean()
        .is_monotonic_increasing
    )
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert_clustering_quality(
        points, result["state_id"].to_numpy(), result["distance"], 3, 0.98
    )


def test_k_means_is_invariant_to_row_order_and_partitioning(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(60, 3)).tolist()))
    dfs = [
        literal_table(spark, r, "n int, vector array<double>")
        for r in (rows, rows[::-1])
    ]
    first_df, second_df = (
        k_means(df.repartition(n), "n", 5, seed=42) for df, n in zip(dfs, (2, 7))
    )
    assert collect_sorted_rows(first_df, "n", "cluster") == collect_sorted_rows(
        second_df, "n", "cluster"
    )


@pytest.mark.parametrize("width", [1, 700])
def test_k_means_handles_fewer_distinct_vectors_than_k(spark, width):
    rows = enumerate([[0.1] * width] * 7 + [[0.7] * width] * 3)
    clustered_df = k_means(
        literal_table(spark, rows, "n int, vector array<double>"), "n", 3, seed=42
    )
    assert collect_sorted_rows(clustered_df.groupBy("cluster").count(), "count") == [
        (3,),
        (7,),
    ]


def test_farthest_vector_is_reassigned_to_empty_cluster(spark):
    df = literal_table(
        spark, [([x], 0) for x in (0.0, 1.0, 9.0)], "vector array<double>, cluster int"
    )
    filled_df = fill_empty_clusters(df, 2)
    assert collect_sorted_rows(filled_df, "cluster", "distance") == [
        (0, 0.5),
        (0, 0.5),
        (1, 0),
    ]
