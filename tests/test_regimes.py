"""Tests for regime features and rolling stats against hand-computed values and a dense matrix."""

import random

import numpy as np
import pandas as pd
import pytest

from panelforge import Windows
from panelforge.operators.panel_dates import (
    centered_vectors,
    fill_missing_dates,
    build_panel_calendar,
)
from panelforge.operators.regimes import PanelSpec, regime_features
from panelforge.plans.factors.series import summarize_performance, rolling_stats
from panelforge.sources.literals import literal_table
from tests.building import month_end, collect_sorted_rows, to_pandas

SCHEMA = "factor_name string, date date, return double"


def make_three_factors():
    """Return rows for three factors: one increasing, one constant and one missing month 2."""
    months = range(1, 16)
    return (
        [("A", month_end(m), m / 64) for m in months]
        + [("B", month_end(m), -1 / 64) for m in months]
        + [("C", month_end(m), (-3 if m % 2 else 4) / 64) for m in months if m != 2]
    )


def make_factors_with_gaps(seed):
    rng = random.Random(seed)
    return [
        (f"f{factor}", month_end(m), rng.gauss(0, 0.03))
        for factor in range(9)
        for m in range(rng.randrange(1, 9), 45)
        if m != 20 and rng.random() > 0.1
    ]


def as_matrix(rows):
    long_pdf = pd.DataFrame(rows, columns=["factor", "date", "value"])
    return long_pdf.set_index(["date", "factor"])["value"].unstack()


def features(spark, rows, windows=Windows()):
    return collect_sorted_rows(
        regime_features(literal_table(spark, rows, SCHEMA), windows)
    )


def test_regime_features_match_hand_computed_values(spark):
    expected = [
        (
            0.060763889,
            0.042968750,
            0.028168369,
            1.802775638,
            0.102459977,
            0.069920241,
            2,
            1,
        ),
        (
            0.053819444,
            0.050781250,
            0.028168369,
            2.080125736,
            0.136215592,
            0.078667374,
            1,
            1,
        ),
        (
            0.071180556,
            0.041666667,
            0.037818657,
            1.247125568,
            0.119337909,
            0.085850064,
            2,
            2,
        ),
        (
            0.064236111,
            0.046875000,
            0.037818657,
            1.385800617,
            0.154152589,
            0.094718182,
            1,
            2,
        ),
    ]
    actual = features(spark, make_three_factors())
    assert [row[0] for row in actual] == [month_end(m) for m in range(12, 16)]
    np.testing.assert_allclose([row[1:] for row in actual], expected, atol=1e-9, rtol=0)


def test_windows_skip_month_missing_from_all_factors(spark):
    rows = [row for row in make_three_factors() if row[1] != month_end(6)]
    assert [row[0] for row in features(spark, rows)] == [
        month_end(m) for m in (13, 14, 15)
    ]


def test_single_factor_date_invalidates_windows_containing_it(spark):
    rows = [
        row for row in make_three_factors() if row[1] != month_end(6) or row[0] == "A"
    ]
    assert features(spark, rows) == []


def test_regime_features_have_no_lookahead(spark):
    future_rows = [("A", month_end(16), 9.0), ("D", month_end(16), -9.0)]
    before = features(spark, make_three_factors())
    after = features(spark, make_three_factors() + future_rows)
    np.testing.assert_allclose(
        [row[1:] for row in after[:-1]], [row[1:] for row in before]
    )


@pytest.mark.parametrize("windows", [Windows(), Windows(1, 5)], ids=str)
def test_features_of_panel_with_gaps_match_dense_matrix(spark, windows):
    rows = make_factors_with_gaps(seed=1)
    matrix = as_matrix(rows)
    returns, expected = matrix.to_numpy(), {}
    for end in range(windows.long, len(returns) + 1):
        short_window = returns[end - windows.short : end]
        long_window = returns[end - windows.long : end]
        mean_short, mean_long, std_long = (
            short_window.mean(axis=0),
            long_window.mean(axis=0),
            long_window.std(axis=0, ddof=1),
        )
        dispersions = pd.DataFrame(long_window).std(axis=1).to_numpy()
        if not np.isnan(mean_long).all() and not np.isnan(dispersions).any():
            averages = [
                np.nanmean(x)
                for x in (mean_short, mean_long, std_long, mean_long / std_long)
            ]
            counts = [(mean_short > 0).sum(), (mean_long > 0).sum()]
            end_date = matrix.index[end - 1]
            expected[end_date] = [
                *averages,
                dispersions[-1],
                dispersions.mean(),
                *counts,
            ]
    actual = features(spark, rows, windows)
    assert expected and [row[0] for row in actual] == list(expected)
    np.testing.assert_allclose(
        [row[1:] for row in actual], list(expected.values()), rtol=1e-9
    )


def test_panels_are_computed_independently(spark):
    panels = {
        "x": make_three_factors(),
        "y": [
            ("A", day, ret)
            for factor, day, ret in make_factors_with_gaps(2)
            if factor == "f0"
        ],
    }
    rows = [(name, *row) for name, panel in panels.items() for row in panel]
    df = literal_table(spark, rows, f"market string, {SCHEMA}")
    actual = collect_sorted_rows(
        regime_features(df, Windows(), PanelSpec(groups=("market",)))
    )
    expected = features(spark, panels["x"])
    assert [row[:2] for row in actual] == [("x", row[0]) for row in expected]
    np.testing.assert_allclose(
        [row[2:] for row in actual], [row[1:] for row in expected]
    )


def test_constant_returns_have_exactly_zero_volatility(spark):
    returns_df = literal_table(
        spark, [("k", month_end(m), 0.1) for m in range(1, 40)], SCHEMA
    )
    rolling_df = rolling_stats(
        returns_df, build_panel_calendar(returns_df), Windows()
    ).dropna(subset="mean_12m")
    assert set(collect_sorted_rows(rolling_df, "volatility_12m", "sharpe_12m")) == {
        (0.0, None)
    }
    assert collect_sorted_rows(
        summarize_performance(returns_df), "volatility", "sharpe", "max_drawdown"
    ) == [(0, None, 0)]


def test_drawdown_starts_from_zero(spark):
    rows = [
        ("k", month_end(m), ret)
        for m, ret in enumerate([-0.5, 0.25, -0.5, 2.0, -0.25], 1)
    ]
    assert collect_sorted_rows(
        summarize_performance(literal_table(spark, rows, SCHEMA)), "max_drawdown"
    ) == [(0.75,)]


def test_grid_and_centered_vectors_match_dense_matrix(spark):
    rows = make_factors_with_gaps(seed=3)
    returns_df = literal_table(spark, rows, SCHEMA)
    matrix = as_matrix(rows)
    calendar = build_panel_calendar(returns_df)

    grid_pdf = to_pandas(
        fill_missing_dates(returns_df, calendar, "factor_name", "return")
    )
    grid_values = grid_pdf.sort_values(["date_number", "factor_name"])[
        "return"
    ].to_numpy()
    np.testing.assert_array_equal(grid_values, matrix.to_numpy().ravel())

    vectors = collect_sorted_rows(
        centered_vectors(returns_df, calendar, "factor_name", "return")
    )
    centered = (matrix - matrix.mean()).fillna(0).T
    np.testing.assert_allclose([row[2] for row in vectors], centered, atol=1e-15)
