"""Tests that settings propagate to jobs and that features have no lookahead bias."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from panelforge import Settings
from panelforge.plans.features.panel import features_panel, model_dataset
from panelforge.plans.stocks.monthly import investable_universe, next_month_targets
from tests.building import month_end, raw_table, collect_sorted_rows, write_inputs
from tests.comparing import assert_same_rows, run_statement
from tests.market import write_market


@pytest.mark.parametrize(
    "wrong",
    [
        {"short_window": 12},
        {"max_missing_share": 80},
        {"long_short_cutoff": 0.6},
        {"publication_lag_months": -1},
        {"sample_start": date(2030, 1, 1)},
    ],
    ids=lambda overrides: next(iter(overrides)),
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_universe_filter_bounds_are_inclusive(spark, tmp_path):
    rows = [
        (1, "1970-01-01", 0, -5, None),
        (2, "2024-12-31", 0, 5, 100),
        (3, "1969-12-31", 0, 5, 100),
        (4, "2025-01-01", 0, 5, 99),
        (5, "2000-01-31", 0, 4.99, 100),
        (6, "2000-01-31", 0, None, 100),
    ]
    data_dir = write_inputs(
        tmp_path, stock_monthly=raw_table("permno,date,ret,prc,Mth Cap", rows)
    )

    def get_investable_ids(**overrides):
        universe_df = investable_universe(
            spark, data_dir, Settings(min_history=1, **overrides)
        )
        return [
            stock_id for (stock_id,) in collect_sorted_rows(universe_df, "stock_id")
        ]

    relaxed_bounds = {
        "sample_start": date(1960, 1, 1),
        "sample_end": date(2030, 1, 1),
        "min_price": 1,
    }
    assert get_investable_ids() == [1, 2]
    assert get_investable_ids(min_market_cap=100, **relaxed_bounds) == [2, 3, 5]


def test_targets_use_latest_record_of_next_calendar_month(spark, tmp_path):
    rows = [
        (1, "2020-01-31", 0.5, 0.0),
        (1, "2020-02-28", 0.25, 0.25),
        (1, "2020-02-14", 9.0, 0.0),
        (1, "2020-03-31", 0.75, None),
        (1, "2020-05-29", 1.0, 0.0),
    ]
    data_dir = write_inputs(
        tmp_path, stock_monthly=raw_table("permno,date,ret,sprtrn", rows)
    )
    assert collect_sorted_rows(
        next_month_targets(spark, data_dir, Settings(min_history=1))
    ) == [
        (1, month_end(1), 0.25, 0.0, 0),
        (1, month_end(2), 0.75, None, None),
        (1, month_end(3), None, None, None),
        (1, month_end(5), None, None, None),
    ]


def test_model_dataset_applies_window_lag_and_split_settings(spark, tmp_path):
    months = range(1, 5)
    stock_rows = [(1, month_end(m), 1.0, 0.0, 10, "A") for m in months]
    report_rows = [("A", month_end(m), 4, m, None) for m in months]
    factor_rows = [
        (name, month_end(m), m * len(name)) for name in ("a", "bbb") for m in months
    ]
    data_dir = write_inputs(
        tmp_path,
        stock_monthly=raw_table("permno,date,ret,sprtrn,prc,cusip", stock_rows),
        firm_reports=raw_table("cusip,date,atq,niq,ltq", report_rows),
        factor_monthly=raw_table("name,date,ret", factor_rows),
    )
    settings = Settings(
        min_history=1,
        short_window=1,
        long_window=2,
        publication_lag_months=1,
        test_start=month_end(3),
    )
    columns = [
        "is_test",
        "compound_return_2m",
        "profitability",
        "leverage",
        "factor_mean_return_2m",
    ]
    assert collect_sorted_rows(
        model_dataset(spark, data_dir, settings=settings), "month_end", *columns
    ) == [
        (month_end(1), False, None, None, None, None),
        (month_end(2), False, 3.0, 0.25, None, 3.0),
        (month_end(3), True, 3.0, 0.5, None, 5.0),
    ]


def test_features_are_unchanged_when_future_rows_are_removed(spark, tmp_path):
    full_dir = write_market(tmp_path / "whole")
    cutoff_date = date(1998, 6, 30)

    def read_up_to_cutoff(table_name, statement):
        date_by_ord = {
            row["ord"]: row["date"]
            for row in run_statement(statement, full_dir).to_pylist()
        }
        table = pq.read_table(f"{full_dir}/{table_name}.parquet")
        return table.filter(
            [
                (date_by_ord[n] or date.min) <= cutoff_date
                for n in table["ord"].to_pylist()
            ]
        )

    truncated_dir = write_inputs(
        tmp_path / "early",
        stock_monthly=read_up_to_cutoff("stock_monthly", "typed_stock_rows"),
        firm_reports=read_up_to_cutoff("firm_reports", "typed_report_rows"),
        factor_monthly=read_up_to_cutoff("factor_monthly", "typed_factor_rows"),
    )
    expected_df = features_panel(spark, full_dir).filter(
        f"month_end <= '{cutoff_date}'"
    )
    assert_same_rows(features_panel(spark, truncated_dir), expected_df)
