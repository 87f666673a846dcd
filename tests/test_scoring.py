"""Tests for scoring new months with a saved model."""

import math
from datetime import date

import pytest

from panelforge.plans.forecasts import scoring
from panelforge.sources.literals import literal_table
from tests.building import to_pandas
from tests.comparing import run_statement

MODEL_SCHEMA = (
    "market_wide array<string>, stock_level array<string>, stock_scales array<double>, "
    "window_months int, n_train long, level double, centers array<double>, slopes array<double>"
)


def test_score_uses_saved_scales_and_centers(spark):
    model_params = (["regime"], ["gain"], [2.0], 120, 9, 0.0, [1.0, 0.25], [-1.0, 4.0])
    rows = [(1, 1.0, 2.0), (2, None, None), (3, 3.0, math.inf)]
    scores_df = scoring.score(
        literal_table(spark, rows, "stock_id long, regime double, gain double"),
        literal_table(spark, [model_params], MODEL_SCHEMA),
    )
    assert sorted(map(tuple, scores_df.collect())) == [
        (1, 9, pytest.approx(1 / (1 + math.exp(-1))), 1),
        (2, 9, 0.5, 1),
        (3, 9, pytest.approx(1 / (1 + math.exp(2))), 0),
    ]


def test_score_new_months_trains_model_only_once(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_job():
        scores = to_pandas(scoring.score_new_months(spark, small_dir, str(tmp_path)))
        return scores.sort_values(["stock_id", "month_end"], ignore_index=True)

    scores = run_job()
    dataset = run_statement("model_dataset", small_dir).to_pandas()
    assert set(scores["n_train"]) == {(dataset["month_end"] > date(2014, 12, 31)).sum()}
    assert scores["month_end"].min() == date(2025, 1, 31)
    assert scores["probability"].between(0, 1).all()
    is_latest_month = scores["month_end"] == scores["month_end"].max()
    assert scores["beats_market"][is_latest_month].isna().all()
    assert scores["beats_market"][~is_latest_month].notna().any()

    monkeypatch.setattr(scoring, "train_model", lambda _: pytest.fail("trained again"))
    assert run_job().equals(scores)
