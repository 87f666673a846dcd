"""Tests for each dataset's cleaning recipe, using synthetic files that cover its edge cases."""

from dataclasses import replace
from datetime import date

import pytest

from panelforge import STOCKS
from panelforge.datasets import Field
from panelforge.functions import cells
from panelforge.operators import recipes
from panelforge.operators.summary import summarize
from panelforge.plans.quality.rows import find_rejected_rows
from panelforge.sources.raw import read_csv
from tests.building import month_end, raw, collect_sorted_rows

STOCK_CSV = """\
 PERMNO ,MthCalDt,Mth_Ret,sprtrn,MthPrc,siccd,Tag
1,2020-01-31,0.10,0.01,-12.5,3571,a
1,2020-01-31,0.20,0.01,-13.5,3571,b
1,2020-01-31,-2,0.01,14,3571,c
1,2020-02-29,-0.99,x,,Z,d
1,2020-03-31,-1.0,0.02,1,3571,e
2.9,2020-01-15,0.05,0.01,7,,f
2,2020-01-31,0.06,0.01,8,,g
3,2020-01-31,0.01,0.01,9,,h
3,2020-01-31,0.02,0.01,9,,i
3,2020-02-29,C,0.01,9,,j
3,2020-03-31,NaN,0.01,9,,k
bad,2020-01-31,0.01,0.01,9,,l
1,not-a-date,0.01,0.01,9,,m
"""

REPORT_CSV = """\
GVKEY,Data Date,CUSIP,TIC,CONM,Sale_Q,Edge,Text_Col,Empty
001004,31/03/2020, 00011122A ,AAA,Alpha,10,7,abc,
001004,31/03/2020,00011122A,AAA, Alpha ,11,,abc,
001004,03/04/2020,00011122A,,Alpha,x,,abc,
002000,31/03/2020,12345678B,BBB,"Beta ""B"", Inc",20,,abc,
002000,30/06/2020,12345678B,BBB,Beta,21,,abc,
003000,31/03/2020,,CCC,Gamma,30,1,abc,1
003000,31/03/2020,NAN,CCC,Gamma,30,1,abc,1
003000,31/02/2020,99999999C,CCC,Gamma,30,1,abc,1
"""


@pytest.fixture
def csv(spark, tmp_path):
    def read_csv_text(text):
        (tmp_path / "file.csv").write_text(text)
        return read_csv(spark, str(tmp_path / "file.csv"))

    return read_csv_text


def test_stock_panel(csv):
    assert collect_sorted_rows(recipes.stock_panel(csv(STOCK_CSV), min_history=2)) == [
        (1, date(2020, 1, 31), 0.2, 0.01, 13.5, "3571", "b"),
        (1, date(2020, 2, 29), -0.99, None, None, "Z", "d"),
        (2, date(2020, 1, 15), 0.05, 0.01, 7.0, None, "f"),
        (2, date(2020, 1, 31), 0.06, 0.01, 8.0, None, "g"),
    ]


def test_rejected_stock_rows_include_reason_and_raw_cells(csv):
    rejected_df = find_rejected_rows(csv(STOCK_CSV), STOCKS, min_history=2)
    assert dict(collect_sorted_rows(rejected_df, "cells.Tag", "reason")) == {
        "a": "superseded",
        "c": "return_floor",
        "e": "return_floor",
        "h": "superseded",
        "i": "short_history",
        "j": "no_return",
        "k": "no_return",
        "l": "no_identifier",
        "m": "no_date",
    }


def test_hot_key_duplicates_reference_same_retained_row(spark):
    duplicates_df = raw(
        spark, "permno,date,ret", [(1, "2020-01-31", 0.1)] * 3000
    ).repartition(5)
    assert collect_sorted_rows(
        find_rejected_rows(duplicates_df, STOCKS), "ord", "winner_ord"
    ) == [(ordinal, 3000) for ordinal in range(1, 3000)]


def test_min_history_counts_distinct_dates(spark):
    months_by_stock = {
        1: range(24),
        2: range(23),
        3: [*range(23), 0],
        4: range(0, 48, 2),
    }
    rows = [
        (stock_id, month_end(m), 0.0)
        for stock_id, months in months_by_stock.items()
        for m in months
    ]
    panel_df = recipes.stock_panel(raw(spark, "permno,date,ret", rows))
    assert collect_sorted_rows(panel_df.groupBy("stock_id").count()) == [
        (1, 24),
        (4, 24),
    ]


def test_numeric_industry_codes_and_timestamps_are_opt_in(spark):
    rows = [(1, "2020-01-31 09:00", 0.1, "0100"), (1, "2020-01-31 16:00", 0.2, "0100")]
    raw_df = raw(spark, "permno,date,ret,siccd", rows)
    custom_spec = STOCKS.reading(siccd=cells.to_number, date=cells.to_timestamp)
    assert collect_sorted_rows(
        recipes.stock_panel(raw_df, 1), "stock_return", "siccd"
    ) == [(0.2, "0100")]
    assert collect_sorted_rows(
        recipes.stock_panel(raw_df, 1, custom_spec), "siccd"
    ) == [(100.0,), (100.0,)]


def test_missing_tokens_and_extra_typed_columns_are_configurable(spark):
    raw_df = raw(
        spark, "permno,date,ret,ticker,Mth Vol", [(1, "2020-01-31", 0.1, "NA", "1e3")]
    )
    custom_spec = replace(STOCKS, missing_tokens=("",))
    custom_spec = custom_spec.extended(Field("volume", ("mthvol",), cells.to_integer))
    assert collect_sorted_rows(recipes.stock_panel(raw_df, 1), "ticker", "Mth Vol") == [
        (None, "1e3")
    ]
    assert collect_sorted_rows(
        recipes.stock_panel(raw_df, 1, custom_spec), "ticker", "volume"
    ) == [("NA", 1000)]


def test_fundamentals_measure_sparsity_before_deduplication(csv):
    clean_df = recipes.fundamentals(csv(REPORT_CSV))
    assert clean_df.columns == [
        "cusip",
        "date",
        "ticker",
        "company_name",
        "gvkey",
        "saleq",
        "edge",
    ]
    assert collect_sorted_rows(clean_df) == [
        ("00011122A", date(2020, 3, 31), "AAA", "Alpha", "001004", 11.0, None),
        ("00011122A", date(2020, 4, 3), None, "Alpha", "001004", None, None),
        ("12345678B", date(2020, 3, 31), "BBB", 'Beta "B", Inc', "002000", 20.0, None),
        ("12345678B", date(2020, 6, 30), "BBB", "Beta", "002000", 21.0, None),
    ]
    assert (
        "edge"
        not in recipes.fundamentals(csv(REPORT_CSV), max_missing_share=0.79).columns
    )


def test_fundamentals_with_hundreds_of_features(spark):
    headers = ",".join(f"Item.{n}" for n in range(300))
    rows = [("A", "31/12/2020", *(n if n % 3 else "x" for n in range(300)))]
    clean_df = recipes.fundamentals(raw(spark, f"cusip,date,{headers}", rows))
    expected = {f"item.{n}": n for n in range(300) if n % 3}
    assert clean_df.drop("cusip", "date").first().asDict() == expected


def test_no_valid_rows_yields_no_features_and_zero_counts(spark):
    clean_df = recipes.fundamentals(
        raw(spark, "cusip,date,atq", [("nan", "31/12/2020", 1)])
    )
    assert clean_df.columns == ["cusip", "date"]
    assert collect_sorted_rows(summarize(clean_df, "cusip", 0)) == [
        (0, 0, None, None, 0)
    ]


def test_factor_deduplication_uses_exact_names_and_keeps_entire_last_valid_row(spark):
    rows = [
        ("size", "2020-01-31", 0.1, 10),
        ("size", "1/31/2020", -7, None),
        ("size", "20200131", "n/a", 30),
        ("Size", "2020-01-31", 0.3, 40),
        ("size ", "2020-01-31", 0.4, 50),
        ("NA", "2020-01-31", 0.5, 60),
    ]
    clean_df = recipes.factor_returns(raw(spark, "name,month,ret,n stocks", rows))
    assert collect_sorted_rows(clean_df, "factor_name", "return", "n_stocks") == [
        ("Size", 0.3, 40.0),
        ("size", -7.0, None),
        ("size ", 0.4, 50.0),
    ]
