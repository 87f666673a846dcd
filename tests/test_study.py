"""Test backtest results against hand-computed values, and reruns after failures or changes."""

from dataclasses import replace
from datetime import date
from statistics import stdev

import pytest

from panelforge import Settings
from panelforge.plans.forecasts import study
from panelforge.sources.literals import literal_table
from tests.building import SimulatedCrash
from tests.market import write_market

PREDICTION_SCHEMA = (
    "stock_id long, month_end date, probability double, next_return double"
)
THRESHOLDS = {50: 0.5, 60: 0.6}
COSTS = {0: 0.0, 100: 0.01}


def collect_summary(spark, rows):
    predictions_df = literal_table(spark, rows, PREDICTION_SCHEMA)
    holdings_df = study.holdings(predictions_df, THRESHOLDS, cutoff=0.5)
    returns_df = study.strategy_returns(predictions_df, holdings_df, THRESHOLDS, COSTS)
    summary_df = study.strategy_performance(returns_df, THRESHOLDS, COSTS)
    return {row[:2]: row[2:] for row in summary_df.collect()}


def test_month_without_confident_predictions_has_zero_return(spark):
    january = date(2020, 1, 31)
    february = date(2020, 2, 29)
    march = date(2020, 3, 31)
    rows = [
        (1, january, 0.7, 0.10),
        (2, january, 0.4, -0.10),
        (1, february, 0.55, -0.05),
        (2, february, 0.45, 0.05),
        (1, march, 0.3, 0.0),
        (2, march, 0.6, 0.05),
    ]
    summary = collect_summary(spark, rows)
    volatility = stdev([0.2, -0.1, 0.05])
    assert summary[50, 0] == pytest.approx(
        (3, 3, 2.0, 0.05, volatility, 0.05 / volatility, 0.1)
    )
    volatility = stdev([0.18, 0.0, 0.03])
    assert summary[60, 100] == pytest.approx(
        (3, 2, 4 / 3, 0.07, volatility, 0.07 / volatility, 0.0)
    )


def test_empty_predictions_yield_one_row_per_strategy(spark):
    assert (
        list(collect_summary(spark, []).values())
        == [(0, 0, None, None, None, None, None)] * 4
    )


def test_rejects_cost_levels_with_duplicate_labels(spark, tmp_path):
    settings = Settings(transaction_costs=(0.001, 0.00101))
    with pytest.raises(ValueError, match="levels"):
        study.run_backtest_study(spark, str(tmp_path), settings=settings)


def test_recomputes_only_incomplete_and_stale_tables(
    spark, tmp_path_factory, monkeypatch
):
    market_dir = write_market(tmp_path_factory.mktemp("market"))
    output_dir = tmp_path_factory.mktemp("out")
    settings = Settings()

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in output_dir.rglob("*.parquet")}

    def run_and_get_written_tables(settings):
        before = get_file_mtimes()
        result_df = study.run_backtest_study(
            spark, market_dir, str(output_dir), settings
        )
        assert result_df.filter("n_months > 0").count() == 4 * len(
            settings.transaction_costs
        )
        return {
            path.relative_to(output_dir).parts[0]
            for path, _ in get_file_mtimes().items() - before.items()
        }

    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(study, "holdings", simulate_crash)
        run_and_get_written_tables(settings)
    cost_dependent_tables = {"strategy_returns", "strategy_performance"}
    assert run_and_get_written_tables(settings) == {"holdings", *cost_dependent_tables}
    assert (
        run_and_get_written_tables(replace(settings, transaction_costs=(0.002,)))
        == cost_dependent_tables
    )
