"""Test input files with nonstandard formats, missing columns or extreme values."""

from datetime import date

import pytest

from panelforge import Settings, Windows
from panelforge.cli import main
from panelforge.jobs import JOBS
from panelforge.operators import recipes
from panelforge.operators.regimes import regime_features
from tests.building import month_end, raw, raw_table, collect_sorted_rows, write_inputs


def test_parses_month_names_times_and_declared_types(spark, configure, tmp_path):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    raw_dates = [
        "31-Jan-2020",
        "1-OCT-1999T09:30:00",
        " 1-oct-1999 16:00:00 ",
        "13/2/2020",
        "3/4/2020",
    ]
    raw_dates += [
        "30-Feb-2020",
        "1-Foo-2020",
        "2020-05-05 24:00:00",
        "2020-05-05 9:30",
        "2020-05-05 x",
    ]
    table = raw_table(
        "permno,date,ret,ticker,siccd",
        [(1, raw_date, 0.1, "NA", "0100") for raw_date in raw_dates],
    )
    data_dir = write_inputs(tmp_path, stock_monthly=table)
    panel_df = JOBS["clean_vendor_stock_file"](
        spark, data_dir, settings=Settings(min_history=5)
    )
    assert collect_sorted_rows(panel_df, "date", "time_of_day", "ticker", "siccd") == [
        (date(1999, 10, 1), "09:30:00", "NA", 100.0),
        (date(1999, 10, 1), "16:00:00", "NA", 100.0),
        (date(2020, 1, 31), "00:00:00", "NA", 100.0),
        (date(2020, 2, 13), "00:00:00", "NA", 100.0),
        (date(2020, 3, 4), "00:00:00", "NA", 100.0),
    ]


def test_cli_applies_input_parsing_options(spark, tmp_path):
    rows = [
        (1, "31.01.2020", 0.1, -999, "007", "007", "1.5"),
        (1, "29.02.2020", 0.2, 5, -999, 8, 2),
    ]
    data_dir = write_inputs(
        tmp_path, stock_monthly=raw_table("permno,date,ret,prc,a,b,c", rows)
    )
    options = (
        "--min-history 1 --date-formats dd.MM.yyyy --missing-tokens -999 --infer-types"
    )
    args = ["--input", data_dir, "--output", str(tmp_path / "out"), *options.split()]
    assert main(["clean_stock_panel", *args, "--column-types", "b=string"]) == 0
    output_df = spark.read.parquet(str(tmp_path / "out" / "stock_panel"))
    assert output_df.dtypes[-3:] == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert collect_sorted_rows(output_df, "price", "a", "b", "c") == [
        (None, 7, "007", 1.5),
        (5.0, None, "8", 2.0),
    ]
    with pytest.raises(ValueError, match="column_types"):
        Settings(column_types={"a": "money"})


def test_builds_feature_panel_from_minimal_stock_schema(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stock_monthly=raw_table("permno,date,ret", [(1, "2020-01-30", 0.1)]),
        firm_reports=raw_table("cusip,date", []),
        factor_monthly=raw_table("name,date,ret", []),
    )
    for name in ("monthly_stock_panel", "features_panel"):
        panel_df = JOBS[name](spark, data_dir, settings=Settings(min_history=1))
        assert collect_sorted_rows(panel_df, "month_end", "stock_return", "price") == [
            (month_end(1), 0.1, None)
        ]


def test_return_overflow_drops_affected_regime_rows(spark):
    rows = [
        (name, month_end(m), m * len(name)) for name in ("a", "bb") for m in range(1, 7)
    ]
    returns_df = recipes.factor_returns(
        raw(spark, "name,date,ret", [*rows, ("a", month_end(3), 1e200)])
    )
    dates = collect_sorted_rows(regime_features(returns_df, Windows(1, 2)), "date")
    assert dates == [(month_end(m),) for m in (2, 5, 6)]
