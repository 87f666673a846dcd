"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import numpy as np
import pytest

from panelforge.functions.statistics import approx_percentiles
from panelforge.plans.fundamentals.profiles import approx_feature_quantiles
from panelforge.plans.quality.sizes import approx_panel_summary
from panelforge.plans.stocks.groups import approx_return_breakpoints
from tests.building import (
    month_end,
    raw_table,
    collect_sorted_rows,
    to_pandas,
    write_inputs,
)
from tests.comparing import run_statement


def assert_percentiles_within_tolerance(estimates, values, percentiles):
    values = np.sort(values)
    rank_tolerance = 0.001 * len(values) + 1
    for percentile in percentiles:
        ranks = np.flatnonzero(values == estimates[f"p{percentile:02d}"]) + 1
        assert np.abs(ranks - percentile / 100 * len(values)).min() <= rank_tolerance


def test_approx_return_breakpoints_within_tolerance(spark, market_dir):
    panel = run_statement("monthly_stock_panel", market_dir).to_pandas()
    returns_by_month = panel.groupby("month_end")["stock_return"]
    result = to_pandas(approx_return_breakpoints(spark, market_dir)).set_index(
        "month_end"
    )
    assert len(result) == len(returns_by_month)
    for month, returns in returns_by_month:
        row = result.loc[month]
        assert row["n_stocks"] == len(returns)
        assert (row["min_return"], row["max_return"]) == (returns.min(), returns.max())
        assert_percentiles_within_tolerance(row, returns, [1, 20, 50, 80, 99])


def test_approx_feature_quantiles_within_tolerance(spark, market_dir):
    values_by_feature = (
        run_statement("kept_feature_values", market_dir)
        .to_pandas()
        .groupby("feature")["x"]
    )
    result = to_pandas(approx_feature_quantiles(spark, market_dir)).set_index("feature")
    assert len(result) == len(values_by_feature)
    for feature, values in values_by_feature:
        assert result.loc[feature, "n_values"] == values.count()
        assert_percentiles_within_tolerance(
            result.loc[feature], values.dropna(), [1, 25, 50, 75, 99]
        )


def test_approx_percentiles_within_tolerance_across_partitions(spark):
    df = spark.range(0, 600_000, numPartitions=30).selectExpr(
        "double(id * 7919 % 600000) AS x"
    )
    estimates = df.agg(*approx_percentiles("x", [1, 50, 99])).first()
    assert_percentiles_within_tolerance(estimates, np.arange(600_000), [1, 50, 99])


def test_approx_panel_summary_within_tolerance(spark, market_dir):
    exact_rows = sorted(
        tuple(row.values())
        for row in run_statement("exact_panel_sizes", market_dir).to_pylist()
    )
    assert collect_sorted_rows(approx_panel_summary(spark, market_dir)) == [
        (*row[:5], *(pytest.approx(count, rel=0.05, abs=2) for count in row[5:]))
        for row in exact_rows
    ]


def test_estimates_are_invariant_to_duplicates_and_row_order(spark, tmp_path):
    def compute_estimates(name, rows):
        data_dir = write_inputs(
            tmp_path / name,
            stock_monthly=raw_table("permno,date,ret", rows),
            firm_reports=raw_table("cusip,date", []),
            factor_monthly=raw_table("name,date,ret", []),
        )
        return collect_sorted_rows(approx_panel_summary(spark, data_dir).drop("n_rows"))

    stocks_per_month = {1: 30_000, 13: 2000, 25: 1000}
    rows = [
        (stock, month_end(month), 0)
        for month, count in stocks_per_month.items()
        for stock in range(count)
    ]
    assert compute_estimates("once", rows) == compute_estimates(
        "repeated", rows[::-1] + rows
    )
