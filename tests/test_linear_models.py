"""Tests that models fitted from moments match reference fits on the raw rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelforge.models import linear
from panelforge.models.linear import Moments, MonthlyMoments
from panelforge.operators.correlations import pairwise_correlations
from panelforge.operators.regression import fit_least_squares
from panelforge.sources.literals import literal_table
from tests.building import collect_sorted_rows


def compute_moments(rows):
    centered = rows - rows.mean(axis=0)
    return Moments(len(rows), rows.mean(axis=0), centered.T @ centered)


@pytest.fixture
def sample():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 3)) * [1, 10, 0.01] + [0, 5, 1]
    return np.c_[features, features @ [1, 0.1, 30] + rng.normal(size=200)]


def test_pooled_monthly_moments_match_direct_computation(spark, sample):
    months = np.arange(200) % 10
    sample[:, 0] = months * 0.1
    df = literal_table(
        spark,
        [(int(month), *row) for month, row in zip(months, sample)],
        "month int, a double, b double, c double, y double",
    )
    pooled = MonthlyMoments.of(df, ["a", "b", "c", "y"], coarse=["a"]).before(7, 4)
    expected = compute_moments(sample[(months >= 3) & (months < 7)])
    assert pooled.n == expected.n
    np.testing.assert_allclose(pooled.mean, expected.mean)
    np.testing.assert_allclose(pooled.scatter, expected.scatter)


def test_least_squares_per_group_with_degenerate_groups(spark, sample):
    groups = {
        name: sample.copy()
        for name in ("collinear", "constant", "flat", "offset", "plain")
    }
    groups["collinear"][:, 2] = sample[:, 0] / 3 - sample[:, 1] / 7
    groups["constant"][:, 1] = 0.1
    groups["flat"][:, 3] = 0.1
    groups["offset"][:, 0] += 1e8
    rows = [(name, *row) for name, group in groups.items() for row in group]
    df = literal_table(spark, rows, "g string, a double, b double, c double, y double")
    fits_df = fit_least_squares(df.repartition(3), ["g"], ["a", "b", "c"], "y")
    fits = {row["g"]: row for row in fits_df.collect()}

    coefficients, rss, *_ = np.linalg.lstsq(
        np.c_[np.ones(200), sample[:, :3]], sample[:, 3]
    )
    np.testing.assert_allclose(
        [fits["plain"]["intercept"], *fits["plain"]["slopes"]], coefficients
    )
    assert fits["plain"]["r_squared"] == pytest.approx(
        1 - rss[0] / (200 * sample[:, 3].var())
    )
    np.testing.assert_allclose(fits["offset"]["slopes"], coefficients[1:], rtol=1e-6)
    assert fits["collinear"][1:] == fits["constant"][1:] == (200, None, None, None)
    assert fits["flat"][1:] == (200, 0.1, [0, 0, 0], None)


def test_least_squares_returns_none_for_collinear_features(sample):
    assert linear.fit_least_squares(compute_moments(sample)) is not None
    sample[:, 2] = sample[:, 0] / 3 + sample[:, 1]
    assert linear.fit_least_squares(compute_moments(sample)) is None


def test_ridge_slopes_and_holdout_error_match_reference(sample):
    sample[:, 1] = 4.0
    train, held_out = sample[:150], sample[150:]
    non_constant = train[:, [0, 2]]
    scaled = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)
    slopes = np.linalg.solve(
        scaled.T @ scaled / 150 + 0.1 * np.eye(2), scaled.T @ train[:, 3] / 150
    )

    model = linear.fit_ridge(compute_moments(train), 0.1)
    np.testing.assert_allclose(
        model.slopes, np.insert(slopes / non_constant.std(axis=0), 1, 0)
    )
    errors = (
        held_out[:, 3] - model.level - (held_out[:, :3] - model.centers) @ model.slopes
    )
    assert model.squared_error(compute_moments(held_out)) == pytest.approx(
        errors @ errors
    )


def test_discriminant_matches_closed_form_lda(sample):
    features = sample[:, :3]
    labels = sample[:, 3] > np.quantile(sample[:, 3], 0.7)
    positive = compute_moments(features[labels])
    negative = compute_moments(features[~labels])
    direction = np.linalg.solve(
        (positive.scatter + negative.scatter) / 200, positive.mean - negative.mean
    )
    log_odds = (
        np.log(positive.n / negative.n)
        + (features - (positive.mean + negative.mean) / 2) @ direction
    )

    model = linear.fit_discriminant(compute_moments(np.c_[features, labels]), 0.0)
    np.testing.assert_allclose(
        model.level + (features - model.centers) @ model.slopes, log_odds
    )


def test_discriminant_gives_zero_log_odds_for_single_class_or_empty_input(sample):
    for train in (compute_moments(np.c_[sample, np.ones(200)]), Moments.pool([], 5)):
        model = linear.fit_discriminant(train, 0.01)
        assert model.level == 0 and not model.slopes.any()


def test_mean_imputation_from_moments(sample):
    features = np.c_[sample[:, :2], np.full(200, 0.3), np.full(200, np.nan)]
    features[::3, 1] = features[::7, 2] = np.nan
    value_mask_pairs = np.stack(
        [np.nan_to_num(features), np.isnan(features)], axis=2
    ).reshape(200, -1)
    imputed = compute_moments(np.c_[value_mask_pairs, sample[:, 3]]).mean_imputed()

    filled = np.where(
        np.isnan(features), [*np.nanmean(features[:, :3], axis=0), 0], features
    )
    expected = compute_moments(np.c_[filled, sample[:, 3]])
    np.testing.assert_allclose(imputed.mean, expected.mean)
    np.testing.assert_allclose(imputed.scatter, expected.scatter, atol=1e-9)
    assert not imputed.scatter[2:4].any()


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, 4.0, 0.1, None),
        (3.0, 6.0, 0.1, None),
        (None, 0.0, 9.0, 1.0),
    ]
    df = literal_table(spark, rows, "a double, `b.x` double, c double, d double")
    assert collect_sorted_rows(pairwise_correlations(df, df.columns)) == [
        ("a", "b.x", 3, pytest.approx(1)),
        ("a", "c", 3, None),
        ("a", "d", 0, None),
        (
            "b.x",
            "c",
            4,
            pytest.approx(np.corrcoef([2, 4, 6, 0], [0.1, 0.1, 0.1, 9])[0, 1]),
        ),
        ("b.x", "d", 1, None),
        ("c", "d", 1, None),
    ]


def test_wide_table_correlations_handle_nulls_constants_and_offsets(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    rng = np.random.default_rng(0)
    data = rng.normal(size=(10_000, 200)) + rng.normal(size=(10_000, 1))
    data[:, 0], data[:, 1] = 0.1, data[:, 1] + 1e9
    data[rng.random(data.shape) < 0.3] = np.nan
    # Where the fifth column is non-null, the third is constant and the fourth is far from its median.
    data[:3000, 2], data[:3000, 3], data[3000:, 4] = 0.7, data[:3000, 3] + 1e8, np.nan
    wide = pd.DataFrame(
        rng.permutation(data), columns=[f"f{n:03d}" for n in range(200)]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(wide)).repartition(3)
    actual = collect_sorted_rows(pairwise_correlations(df, df.columns))
    expected = wide.corr().to_numpy()[np.triu_indices(200, 1)]
    np.testing.assert_allclose(
        np.array([row[3] for row in actual], float), expected, atol=1e-6
    )
