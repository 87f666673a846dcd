"""Correlations between all column pairs, using pairwise-complete observations.

Each task computes centred moment matrices with a few matrix products. This costs one
multiplication per row and pair, and each task emits only one partial aggregate per column pair.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, try_divide

from panelforge.functions.statistics import finite_or_null
from panelforge.operators.sparsity import feature_array, feature_name_at

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
_PARTIAL_MOMENTS_SCHEMA = (
    "i long, j long, n long, a double, b double, aa double, bb double, ab double"
)


class _Moments(NamedTuple):
    """Pairwise moments: entry ``[i, j]`` covers column ``i`` where column ``j`` is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over the ``n_pairs`` rows with both values.

    The correlation is null if either column is exactly constant over those rows.
    """
    features = sorted(features)
    partials_df = df.select(feature_array(features).alias("cells")).mapInArrow(
        _compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("i", "j")

    def pool_means(mean_col: str) -> Column:
        return try_divide(
            F.sum(col("n") * col(mean_col)).over(pair_window),
            F.sum("n").over(pair_window),
        )

    # Subtract one partition's mean first, so that identical partition means centre to exactly 0.
    shifted_df = partials_df.withColumns(
        {x: col(x) - max_by(x, "n").over(pair_window) for x in "ab"}
    )
    centred_df = shifted_df.withColumns({x: col(x) - pool_means(x) for x in "ab"})
    denominator = "sqrt(sum(aa + n * a * a)) * sqrt(sum(bb + n * b * b))"
    correlation = finite_or_null(
        expr(f"try_divide(sum(ab + n * a * b), {denominator})")
    )
    summary_df = centred_df.groupBy("i", "j").agg(
        F.sum("n").alias("n_pairs"), correlation.alias("correlation")
    )
    return summary_df.select(
        feature_name_at(features, "i").alias("feature_a"),
        feature_name_at(features, "j").alias("feature_b"),
        "n_pairs",
        "correlation",
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(
            batch["cells"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        for batch in batches
        if len(batch)
    )
    if first := next(batch_moments, None):
        n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
        i, j = np.triu_indices(len(n), 1)
        pair_stats = [
            mean[i, j],
            mean[j, i],
            squares[i, j],
            squares[j, i],
            products[i, j],
        ]
        yield pa.record_batch(
            [i, j, n[i, j].astype(np.int64), *pair_stats], "i j n a b aa bb ab".split()
        )


def _compute_moments(values: np.ndarray) -> _Moments:
    is_present = ~np.isnan(values)
    medians = np.sort(values, axis=0)[
        is_present.sum(axis=0) // 2, np.arange(values.shape[1])
    ]
    shifted = np.where(is_present, values - medians, 0)
    weights = is_present.astype(float)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted**2).T @ weights
    offset = sums / np.maximum(n, 1)
    unshifted_sums = np.where(is_present, values, 0).T @ weights
    mean = np.where(n > 1, medians[:, None] + offset, unshifted_sums)
    squares = np.where(n > 1, raw_squares - sums * offset, 0)
    products = shifted.T @ shifted - sums * offset.T

    for i, j in np.argwhere(
        (n > 1) & (squares < _CANCELLATION_TOLERANCE * raw_squares)
    ):
        pair_values = values[:, [i, j]][is_present[:, i] & is_present[:, j]]
        pair_mean = pair_values[0] + (pair_values - pair_values[0]).mean(axis=0)
        a, b = (pair_values - pair_mean).T
        mean[i, j], squares[i, j], products[i, j], products[j, i] = (
            pair_mean[0],
            a @ a,
            a @ b,
            a @ b,
        )
    return _Moments(n, mean, squares, products)


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    n = first.n + second.n
    delta = second.mean - first.mean
    weight = second.n / np.maximum(n, 1)
    return _Moments(
        n,
        first.mean + delta * weight,
        first.squares + second.squares + first.n * weight * delta**2,
        first.products + second.products + first.n * weight * delta * delta.T,
    )
