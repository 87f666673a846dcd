"""Tests for rolling models against reference refits and on out-of-sample data."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from panelforge import Settings
from panelforge.functions.months import month_number
from panelforge.models.classifier import RollingClassifier
from panelforge.plans.features.panel import model_dataset, read_months
from panelforge.plans.forecasts import classification, evaluation, returns
from panelforge.plans.forecasts.windows import train_windows
from panelforge.sources.literals import literal_table
from tests.building import SimulatedCrash, collect_sorted_rows, fail_on_call, to_pandas
from tests.comparing import assert_same_rows, run_statement
from tests.market import write_market

KEYS = ["stock_id", "month_end"]
PREDICTORS = [
    "stock_return",
    "compound_return_12m",
    "volatility_12m",
    "profitability",
    "factor_mean_return_12m",
]


@pytest.fixture(scope="module")
def dataset(market_dir):
    rows = run_statement("model_dataset", market_dir).to_pandas().sort_values(KEYS)
    return rows.assign(
        month=[day.year * 12 + day.month - 1 for day in rows["month_end"]]
    )


@pytest.fixture(scope="module")
def prediction_dir(tmp_path_factory, market_dir):
    return str(tmp_path_factory.mktemp(f"predictions-{Path(market_dir).name}"))


@pytest.fixture(scope="module")
def predictions(spark, market_dir, prediction_dir):
    predictions_df = classification.rolling_classifier_predictions(
        spark, market_dir, prediction_dir
    )
    return to_pandas(
        predictions_df.withColumn("year", F.year("month_end"))
    ).sort_values(KEYS)


def before(rows, month):
    return rows[rows["month"].between(month - 120, month - 1)]


def auc(rows):
    positive_ranks = rows["probability"].rank()[rows["beats_market"] == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(rows) - len(positive_ranks)
    )


def test_return_forecasts_match_monthly_refit(spark, market_dir, dataset):
    complete_cases = dataset.dropna(subset=PREDICTORS)
    expected = []
    for month, rows in complete_cases[complete_cases["is_test"]].groupby("month"):
        train = before(complete_cases, month)
        coefficients = np.linalg.lstsq(
            train[PREDICTORS].assign(one=1), train["next_return"]
        )[0]
        forecast = rows[PREDICTORS].assign(one=1) @ coefficients
        baseline = train["next_return"].mean()
        expected.append(
            rows.assign(
                n_train=len(train), predicted_return=forecast, baseline_return=baseline
            )
        )
    actual = to_pandas(returns.rolling_return_regression(spark, market_dir))
    actual = actual.set_index(KEYS).sort_index()
    expected = pd.concat(expected).set_index(KEYS).sort_index()[actual.columns]
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-8, atol=1e-12)


def test_insufficient_data_yields_null_forecast_and_no_selected_penalty(
    spark, tmp_path
):
    data_dir = write_market(tmp_path)
    settings = Settings(sample_start=date(2000, 1, 1))
    forecasts = to_pandas(
        returns.rolling_return_regression(spark, data_dir, settings=settings)
    )
    assert forecasts["n_train"].min() == 0 and forecasts["n_train"].max() > 30
    assert (forecasts["predicted_return"].isna() == (forecasts["n_train"] < 30)).all()
    assert (forecasts["baseline_return"].isna() == (forecasts["n_train"] == 0)).all()

    scores_df = returns.select_model_penalty(spark, data_dir, settings)
    assert (
        collect_sorted_rows(scores_df, "n_validation", "validation_mse", "chosen")
        == [(0, None, False)] * 5
    )


def test_penalty_scores_match_ridge_refit(spark, market_dir, dataset):
    complete_cases = dataset.dropna(subset=PREDICTORS)

    def compute_errors(penalty, year):
        train = before(complete_cases, year * 12)
        held_out = complete_cases[complete_cases["month"] // 12 == year]
        train_mean = train[PREDICTORS].mean()
        train_std = train[PREDICTORS].std(ddof=0)
        x = (train[PREDICTORS] - train_mean) / train_std
        y = train["next_return"]
        slopes = np.linalg.solve(x.T @ x + len(x) * penalty * np.eye(5), x.T @ y)
        forecast = y.mean() + (held_out[PREDICTORS] - train_mean) / train_std @ slopes
        return held_out["next_return"] - forecast

    squared_errors = [
        pd.concat(compute_errors(p, year) for year in range(1995, 2000)) ** 2
        for p in returns.RIDGE_PENALTIES
    ]
    mse_scores = [values.mean() for values in squared_errors]
    assert collect_sorted_rows(returns.select_model_penalty(spark, market_dir)) == [
        (
            index,
            penalty,
            len(squared_errors[0]),
            pytest.approx(mse, rel=1e-10),
            mse == min(mse_scores),
        )
        for index, (penalty, mse) in enumerate(
            zip(returns.RIDGE_PENALTIES, mse_scores), 1
        )
    ]


def test_train_windows_count_distinct_stocks_with_history_gaps(spark):
    months_by_stock = {1: [0, 1, 2, 9], 2: [0, 3, 4], 3: [2, 5, 6, 20]}
    rows = [
        (stock, 24_000 + month, 1)
        for stock, months in months_by_stock.items()
        for month in months
    ]
    windows_df = train_windows(
        literal_table(spark, rows, "stock_id int, month int, beats_market int"), 3
    )
    assert [
        count
        for _, count in collect_sorted_rows(windows_df, "month_end", "n_train_stocks")
    ] == [
        len({stock for stock, month, _ in rows if test_month - 3 <= month < test_month})
        for test_month in sorted({month for _, month, _ in rows})
    ]


def test_classifier_scores_every_test_row(predictions, dataset):
    columns = [*KEYS, "beats_market"]
    np.testing.assert_array_equal(
        predictions[columns], dataset[dataset["is_test"]][columns]
    )
    assert predictions["probability"].between(0, 1).all()
    assert (predictions["predicted"] == (predictions["probability"] >= 0.5)).all()
    for (year, train_end, n_train), _ in predictions.groupby(
        ["year", "train_end", "n_train"]
    ):
        assert (train_end, n_train) == (
            date(year - 1, 12, 31),
            len(before(dataset, year * 12)),
        )


def test_classifier_beats_chance_out_of_sample(spark, sample_dir):
    predictions = to_pandas(
        classification.rolling_classifier_predictions(spark, sample_dir)
    )
    assert auc(predictions) >= 0.53
    assert (predictions["predicted"] == predictions["beats_market"]).mean() > 0.51


def test_fit_ignores_rows_outside_training_window(spark, market_dir):
    df = spark.createDataFrame(run_statement("model_dataset", market_dir))
    df = df.withColumn("month", month_number("month_end"))
    classifier = classification.build_classifier(Settings())
    full_fit, window_fit = (
        np.hstack(classifier.fit(classifier.summarize(input_df), 2005))
        for input_df in (df, df.where("year(month_end) BETWEEN 1995 AND 2004"))
    )
    np.testing.assert_allclose(full_fit, window_fit, rtol=1e-9)


def test_resumed_run_trains_only_missing_years(
    spark, market_dir, tmp_path, monkeypatch, predictions
):
    def run():
        return classification.rolling_classifier_predictions(
            spark, market_dir, str(tmp_path)
        )

    years = sorted(set(predictions["year"]))
    step = len(years) // 2
    monkeypatch.setattr(classification, "YEARS_PER_STEP", step)
    calls = fail_on_call(monkeypatch, RollingClassifier, "fit", step + 1)
    with pytest.raises(SimulatedCrash):
        run()
    run()
    resumed = to_pandas(run()).sort_values(KEYS)
    assert [year for *_, year in calls] == years[: step + 1] + years[step:]
    np.testing.assert_allclose(
        resumed["probability"], predictions["probability"], rtol=1e-9
    )


def test_changed_settings_overwrite_predictions(spark, small_dir, tmp_path):
    def run(**settings):
        job = classification.rolling_classifier_predictions
        return job(spark, small_dir, str(tmp_path), Settings(**settings))

    run(test_start=date(2020, 1, 31))
    untrained_df = run(sample_start=date(2010, 1, 1), sample_end=date(2010, 12, 31))
    assert set(
        collect_sorted_rows(untrained_df, "train_end", "n_train", "probability")
    ) == {(date(2009, 12, 31), 0, 0.5)}


def test_threshold_metrics_match_saved_predictions(
    spark, market_dir, prediction_dir, predictions
):
    metrics = to_pandas(
        evaluation.confidence_threshold_metrics(spark, market_dir, prediction_dir)
    )
    expected = []
    for year, rows in predictions.groupby("year"):
        for threshold_pct in (50, 55, 60, 65):
            confident = rows[
                np.maximum(rows["probability"], 1 - rows["probability"])
                >= threshold_pct / 100
            ]
            accuracy = (confident["predicted"] == confident["beats_market"]).mean()
            brier = ((confident["probability"] - confident["beats_market"]) ** 2).mean()
            expected.append(
                (
                    year,
                    threshold_pct,
                    len(rows),
                    rows["beats_market"].mean(),
                    len(confident),
                    accuracy,
                    brier,
                )
            )
    np.testing.assert_allclose(
        metrics.sort_values(["test_year", "threshold_pct"]), expected
    )


def test_yearly_auc(spark, market_dir, prediction_dir, predictions):
    auc_df = evaluation.classifier_yearly_auc(spark, market_dir, prediction_dir)
    expected = {year: auc(rows) for year, rows in predictions.groupby("year")}
    assert dict(collect_sorted_rows(auc_df, "test_year", "auc")) == pytest.approx(
        expected
    )


def test_portfolio_returns_match_monthly_backtest(
    spark, market_dir, prediction_dir, predictions, dataset
):
    portfolio_df = evaluation.prediction_portfolio_returns(
        spark, market_dir, prediction_dir
    )
    previous_weights = pd.Series(dtype=float)
    expected = []
    for _, rows in predictions.merge(dataset[[*KEYS, "next_return"]]).groupby(
        "month_end"
    ):
        ranked = rows.sort_values(["probability", "stock_id"]).set_index("stock_id")
        leg_size = len(rows) // 5
        sides = [-1] * leg_size + [0] * (len(rows) - 2 * leg_size) + [1] * leg_size
        weights = pd.Series(sides, ranked.index) / leg_size
        turnover = weights.sub(previous_weights, fill_value=0).abs().sum()
        expected.append(weights @ ranked["next_return"] - 0.005 * turnover)
        previous_weights = weights
    actual = collect_sorted_rows(
        portfolio_df.where("cost = 0.005"), "month_end", "net_return"
    )
    np.testing.assert_allclose(
        [value for _, value in actual], [*expected, -0.01], atol=1e-12
    )
    assert collect_sorted_rows(
        portfolio_df.where("only_closes AND cost = 0"), "month_end"
    ) == [actual[-1][:1]]


def test_feature_importances_sum_to_one_per_year(spark, market_dir, predictions):
    importance = to_pandas(classification.feature_importance(spark, market_dir))
    groups = importance.groupby(["test_year", "feature_group"])
    n_features = importance.groupby("test_year")["feature"].nunique()
    assert n_features.to_dict() == dict.fromkeys(predictions["year"], 13)
    np.testing.assert_allclose(importance.groupby("test_year")["share"].sum(), 1)
    np.testing.assert_allclose(groups["share"].sum(), groups["group_share"].max())


def test_informative_feature_has_largest_contribution(spark):
    rng = np.random.default_rng(1)
    signal, noise = rng.normal(size=(2, 2400))
    labels = (signal + rng.normal(size=2400) > 0).astype(int)
    rows = [
        (24_000 + n % 24, date(2002, 1, 31), signal[n], noise[n], n % 24, labels[n])
        for n in range(2400)
    ]
    rows[0] = (24_000, date(2002, 1, 31), float("inf"), 1e300, None, 1)
    schema = "month int, month_end date, signal double, noise double, trend int, beats_market int"
    df = literal_table(spark, rows, schema)
    classifier = RollingClassifier({"signal": 1.0, "noise": 1.0}, ["trend"], 120)
    scored_df = classifier.with_models(
        df, [classifier.fit(classifier.summarize(df), 2002)]
    )
    agg_exprs = [
        avg(F.abs(term)).alias(name)
        for name, term in classifier.contributions().items()
    ]
    importance = scored_df.agg(*agg_exprs).first()
    assert importance["signal"] > 10 * (importance["noise"] + importance["trend"])


def test_read_months_prunes_partitions_outside_date_range(spark, small_dir, tmp_path):
    start_date = date(2001, 11, 1)
    end_date = date(2002, 2, 28)
    full_df = model_dataset(spark, small_dir, str(tmp_path))
    expected = full_df.where(col("month_end").between(start_date, end_date)).toArrow()
    # Deliberately corrupt an out-of-range partition: the read must not open its files.
    for part_file in (tmp_path / "model_dataset" / "year=2003").glob("part-*"):
        part_file.write_bytes(b"unreadable")
    assert_same_rows(
        read_months(spark, str(tmp_path / "model_dataset"), start_date, end_date),
        expected,
    )
