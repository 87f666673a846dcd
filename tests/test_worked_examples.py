"""Test reports against hand-computed results on a small market dataset."""

from datetime import date
from math import sqrt

import pytest

from panelforge import Settings
from panelforge.jobs import JOBS
from tests.building import month_end, raw_table, collect_sorted_rows, write_inputs

JAN, FEB, MAR, APR = map(month_end, (1, 2, 3, 4))
SHORT_WINDOW_SETTINGS = Settings(min_history=2, short_window=1, long_window=2)

STOCKS = [
    (1, "7", "AAAAAAAA", "A", "0100", JAN, 0.25, 0.5, 100),
    (1, "7", "AAAAAAAA", "A", "0100", FEB, 0.5, 0.25, 300),
    (1, "7", "AAAAAAAA", " ", "0100", FEB, 0.75, 0.25, 300),
    (1, "7", "AAAAAAAA", "B", "0100", MAR, -0.25, 0, 100),
    (2, " 7", "BBBBBBBB", "C", "0199", JAN, 0.75, 0.25, 300),
    (2, " 7", "BBBBBBBB", "C", "0199", FEB, "0", 0.25, 0),
    (2, " 7", "BBBBBBBB", "C", "0199", FEB, "-0", "2.5e-1", 0),
    (2, " 7", "BBBBBBBB", "C", "0199", APR, 0.5, None, 0),
    (3, "8", "CCCCCCCC", "D", "0100", JAN, 0.1, 0.5, 1),
    (3, "8", "CCCCCCCC", "D", "0100", FEB, -1, 0.5, 1),
    ("1e30", "8", "CCCCCCCC", "D", "0100", "soon", 0.1, "NA", 1),
]
FACTORS = [
    ("a", JAN, 0.25),
    ("a", FEB, 0.75),
    ("a", MAR, 0.1),
    ("a", MAR, -0.75),
    ("a", APR, 0.25),
]
FACTORS += [("b", JAN, 0.25), ("b", FEB, 0.25), ("b", MAR, -0.25)]
REPORTS = [("AAAAAAAA1", "30/11/2019", 1), ("AAAAAAAA1", "30/11/2019", 5)]
REPORTS += [
    ("AAAAAAAA1", "31/12/2019", 5),
    ("CCCCCCCC1", "31/03/2020", None),
    ("", MAR, 1),
]

# Sample standard deviations of two values 0.5 apart (NARROW) and 0.75 apart (WIDE), and of the
# first three returns of factors a (OF_A) and b (OF_B).
NARROW = sqrt(1 / 8)
WIDE = sqrt(9 / 32)
OF_A = sqrt(7 / 12)
OF_B = sqrt(1 / 12)

EXPECTED = {
    "market_return_series": [
        (JAN, 2, 0.25, 1, 0, 0.5, NARROW),
        (FEB, 2, 0.25, 0, 0, 0.375, WIDE),
        (MAR, 1, 0, 0, 0, -0.25, None),
        (APR, 1, None, 0, 1, 0.5, None),
    ],
    "firm_month_returns": [
        ("7", JAN, 2, 0, 400, 0.5, None),
        ("7", FEB, 2, 2, 300, 0.375, 0.1875),
        ("7", MAR, 1, 1, 100, -0.25, -0.25),
        ("7", APR, 1, 0, None, 0.5, None),
    ],
    "industry_regime_features": [
        (
            "01",
            FEB,
            0.375,
            0.4375,
            (NARROW + WIDE) / 2,
            (0.5 / NARROW + 0.375 / WIDE) / 2,
        )
        + (WIDE, (NARROW + WIDE) / 2, 1, 2)
    ],
    "identifier_history": [
        (1, 1, "AAAAAAAA", "A", JAN, FEB, MAR, 2),
        (1, 2, "AAAAAAAA", "B", MAR, MAR, None, 1),
        (2, 1, "BBBBBBBB", "C", JAN, APR, None, 3),
    ],
    "point_in_time_history_screen": [
        (1, FEB, 0.75, 10, 2, FEB),
        (1, MAR, -0.25, 10, 3, FEB),
        (2, FEB, 0, 10, 2, FEB),
        (2, APR, 0.5, 10, 3, FEB),
    ],
    "merge_coverage": [(2020, 6, 2, 3, 2, 2, 1, 91, 91)],
    "cleaning_funnel": [
        ("factors", 2020, 8, 8, 8, 7, 7),
        ("fundamentals", 2019, 3, 3, 3, 2, 2),
        ("fundamentals", 2020, 2, 1, 1, 1, 1),
        ("stocks", -1, 1, 0, 0, 0, 0),
        ("stocks", 2020, 10, 10, 9, 7, 6),
    ],
    "conflicting_duplicates": [
        ("factors", "a", MAR, 2, 2, -0.75, 0.1, 0.1, -0.75, 4),
        ("stocks", "1", FEB, 2, 2, 0.5, 0.75, 0.5, 0.75, 3),
    ],
    "unparsed_cells": [
        ("stocks", "date", 1, "soon", 1, 1),
        ("stocks", "permno", 1, "1e30", 1, 1),
    ],
    "factor_returns_by_regime": [
        ("a", "down", 1, 0.25, None, 1),
        ("a", "up", 1, -0.75, None, 0),
        ("b", "up", 1, -0.25, None, 0),
    ],
    "regime_window_sweep": [
        (
            3,
            MAR,
            2,
            1 / 12,
            (OF_A + OF_B) / 2,
            (1 / OF_A + 1 / OF_B) / 24,
            2 * NARROW / 3,
            2,
        ),
        (3, APR, 1, 1 / 12, OF_A, 1 / OF_A / 12, None, 1),
    ],
    "factor_cross_section": [
        (JAN, 2, 2, 0.25, 0, None, 2, 0, False),
        (FEB, 2, 2, 0.5, NARROW, NARROW / 2, 2, 2, True),
        (MAR, 2, 0, -0.5, NARROW, NARROW, 2, 2, True),
        (APR, 1, 1, 0.25, None, None, 1, 1, False),
    ],
    "fundamentals_yearly_profile": [
        (2019, "atq", 2, 2, 1, 5, 0, 5, 5),
        (2020, "atq", 1, 0, 0, None, None, None, None),
    ],
}


def assert_rows(df, expected):
    def approx_if_numeric(value):
        return (
            pytest.approx(value, rel=1e-9) if isinstance(value, int | float) else value
        )

    assert collect_sorted_rows(df) == [
        tuple(map(approx_if_numeric, row)) for row in expected
    ]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    headers = "permno,permco,cusip,ticker,siccd,date,ret,sprtrn,mthcap,prc"
    return write_inputs(
        tmp_path_factory.mktemp("tiny"),
        stock_monthly=raw_table(headers, [(*row, -10) for row in STOCKS]),
        factor_monthly=raw_table("name,date,ret", FACTORS),
        firm_reports=raw_table("cusip,date,atq", REPORTS),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tiny_dir, name):
    assert_rows(
        JOBS[name](spark, tiny_dir, settings=SHORT_WINDOW_SETTINGS), EXPECTED[name]
    )


def test_parquet_sink_writes_typed_rows_sorted_by_key_with_all_versions(
    spark, tiny_dir
):
    output_df = JOBS["parquet_sink"](spark, tiny_dir)
    stored_rows = output_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert [row.ord for row in stored_rows] == [11, *range(1, 11)]
    assert (stored_rows[3].date, stored_rows[3].stock_return, stored_rows[3].price) == (
        FEB,
        0.75,
        10,
    )


def test_beta_requires_24_market_returns_with_nonzero_variance(spark, tmp_path):
    rows = [(1, month_end(2 * m), 0.01 + m / 32, m / 64) for m in range(1, 25)]
    rows += [(2, month_end(2 * m), m / 32, 0.5) for m in range(1, 25)] + [
        (1, month_end(62), 0, None)
    ]
    data_dir = write_inputs(
        tmp_path, stock_monthly=raw_table("permno,date,ret,sprtrn", rows)
    )
    betas_df = JOBS["rolling_market_beta"](spark, data_dir)
    assert_rows(
        betas_df.filter(betas_df.month_end >= date(2023, 12, 1)),
        [
            (1, month_end(48), 24, 2, 0.01),
            (1, month_end(62), 23, None, None),
            (2, month_end(48), 24, None, None),
        ],
    )


def test_signal_summary_with_one_positive_and_one_negative_month(spark, tmp_path):
    slopes = {JAN: 0.01, FEB: 0.01, MAR: -0.02}
    rows = [
        (k, day, k * slope, 0, 10) for k in range(1, 6) for day, slope in slopes.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        stock_monthly=raw_table("permno,date,ret,sprtrn,prc", rows),
        firm_reports=raw_table("cusip,date,atq", REPORTS),
    )
    assert_rows(
        JOBS["signal_summary"](spark, data_dir, Settings(min_history=1)),
        [
            ("stock_return", "rank_correlation", 2, 0, sqrt(2), 0, 0.5),
            ("stock_return", "spread", 2, -0.02, sqrt(0.0072), -1 / 3, 0.5),
        ],
    )
