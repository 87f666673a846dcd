"""Tests for ranked accounting features against hand-computed values and pandas."""

from datetime import date

import pandas as pd
import pytest

from panelforge.plans.features.ranks import centred_ranks, ranked_accounting_features
from panelforge.sources.literals import literal_table
from tests.building import to_pandas
from tests.comparing import assert_same_rows, run_statement
from tests.test_plans import parse_operators, explain_plan

JANUARY = date(2020, 1, 31)
FEBRUARY = date(2020, 2, 29)
SCHEMA = "stock_id long, month_end date, `a.b` double, value double"
KEYS = ["stock_id", "month_end"]


@pytest.mark.parametrize("sliced", [False, True])
def test_centred_ranks_handles_ties_nulls_and_single_values(spark, sliced):
    rows = [
        (1, JANUARY, 0.0, 7.0),
        (2, JANUARY, -0.0, 7.0),
        (3, JANUARY, 1e300, None),
        (4, JANUARY, None, None),
        (5, FEBRUARY, -3.0, None),
    ]
    ranked_df = centred_ranks(
        literal_table(spark, rows, SCHEMA), ["a.b", "value"], sliced
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        (1, JANUARY, 0, -0.25, 0.0),
        (2, JANUARY, 0, -0.25, 0.0),
        (3, JANUARY, 1, 0.5, 0.0),
        (4, JANUARY, 2, 0.0, 0.0),
        (5, FEBRUARY, 1, 0.0, 0.0),
    ]


def test_unsliced_ranking_uses_one_shuffle_and_no_explode(spark):
    df = spark.range(500).selectExpr(
        "id AS stock_id",
        "last_day(make_date(2020, 1 + int(id % 3), 1)) AS month_end",
        "double(nullif(hash(id) % 7, 3)) AS tied",
        "double(hash(id)) AS spread",
    )
    ranked_df = centred_ranks(df, ["tied", "spread"])
    operators = parse_operators(explain_plan(ranked_df))
    assert operators.count("Exchange") == 1 and "Generate" not in operators
    assert_same_rows(ranked_df, centred_ranks(df, ["tied", "spread"], sliced=True))


def test_empty_feature_list_preserves_rows(spark):
    df = literal_table(spark, [(1, JANUARY)], "stock_id long, month_end date")
    assert centred_ranks(df, []).collect() == [(1, JANUARY, 0)]


def test_job_matches_pandas_and_saves_only_retained_features(
    spark, small_dir, tmp_path
):
    monthly_pdf, investable_pdf, reports_pdf = (
        run_statement(name, small_dir).to_pandas()
        for name in (
            "monthly_stock_panel",
            "investable_universe",
            "attach_fundamentals",
        )
    )
    joined_pdf = (
        monthly_pdf[[*KEYS, "date"]]
        .merge(investable_pdf[["stock_id", "date"]])
        .merge(reports_pdf)
    )
    joined_pdf = joined_pdf.set_index(KEYS).sort_index()
    by_month = joined_pdf[["atq", "ltq", "ceqq", "saleq", "niq"]].groupby("month_end")
    expected = (2 * by_month.rank() / (by_month.transform("count") + 1) - 1).fillna(0.0)

    actual = to_pandas(ranked_accounting_features(spark, small_dir, str(tmp_path)))
    actual = actual.set_index(KEYS).sort_index()
    pd.testing.assert_frame_equal(actual[expected.columns], expected)
    pd.testing.assert_series_equal(actual["report_date"], joined_pdf["report_date"])
    assert actual["busdesc"].isna().all()
    assert "busdesc" not in pd.read_parquet(tmp_path / "ranked_accounting_features")
