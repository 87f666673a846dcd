"""Linear regression forecasts of next-month returns, and ridge penalty selection."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from panelforge.functions.months import month_number_of
from panelforge.models import linear
from panelforge.models.linear import MonthlyMoments
from panelforge.plans.features.panel import model_rows
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import materialize, output_path

MIN_TRAINING_ROWS = 30
RIDGE_PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)
VALIDATION_YEARS = 5


def rolling_return_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save return forecasts from a linear model refitted monthly on a trailing window.

    The baseline is the mean return of the same training rows. The forecast is null if there are
    too few training rows or the design matrix is rank-deficient.
    """
    predictors, rows = _complete_rows(Inputs(spark, data_dir, settings))
    rows = materialize(rows.drop("beats_market"), "regression-rows")
    moments = MonthlyMoments.of(rows, [*predictors, "next_return"])

    def refit(month: int) -> tuple:
        train = moments.before(month, settings.train_window_months)
        model = (
            linear.fit_least_squares(train) if train.n >= MIN_TRAINING_ROWS else None
        )
        baseline = float(train.mean[-1]) if train.n else None
        return (
            month,
            train.n,
            baseline,
            *(model.parameters() if model else (None, None, None)),
        )

    first_test_month = month_number_of(settings.test_start)
    monthly_models = literal_table(
        spark,
        (refit(month) for month in moments.by_month if month >= first_test_month),
        f"month int, n_train long, baseline_return double, {linear.PARAMETER_SCHEMA}",
    )
    forecasts = (
        rows.filter("is_test")
        .join(broadcast(monthly_models), "month")
        .select(
            "stock_id",
            "month_end",
            "n_train",
            "next_return",
            linear.score(predictors).alias("predicted_return"),
            "baseline_return",
        )
    )
    return save_table(forecasts, output_path(spark, output_dir, "return_forecasts"))


def select_model_penalty(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Select the ridge penalty by walk-forward validation on the last years before the test period.

    Each year is predicted by a model trained on the preceding months, and ties go to the larger
    penalty. All folds and penalties are evaluated from a single pass over the data.
    """
    predictors, rows = _complete_rows(Inputs(spark, data_dir, settings))
    moments = MonthlyMoments.of(
        rows.filter("NOT is_test"), [*predictors, "next_return"]
    )
    years = range(settings.test_start.year - VALIDATION_YEARS, settings.test_start.year)
    folds = [
        (train, moments.span(year * 12, 12))
        for year in years
        if (train := moments.before(year * 12, settings.train_window_months)).n
        >= MIN_TRAINING_ROWS
    ]
    n_validation = sum(held_out.n for _, held_out in folds)

    def compute_validation_mse(penalty: float) -> float | None:
        sse = sum(
            linear.fit_ridge(train, penalty).squared_error(held_out)
            for train, held_out in folds
        )
        return sse / n_validation if n_validation and math.isfinite(sse) else None

    errors = {penalty: compute_validation_mse(penalty) for penalty in penalties}
    valid_penalties = [
        penalty for penalty, error in errors.items() if error is not None
    ]
    best = min(
        valid_penalties, key=lambda penalty: (errors[penalty], -penalty), default=None
    )
    return literal_table(
        spark,
        (
            (candidate, float(penalty), n_validation, error, penalty == best)
            for candidate, (penalty, error) in enumerate(errors.items(), 1)
        ),
        "candidate int, penalty double, n_validation long, validation_mse double, chosen boolean",
    )


def _complete_rows(inputs: Inputs) -> tuple[list[str], DataFrame]:
    """Return the regression's predictor names and the modelling rows with no missing predictors."""
    long_window = inputs.settings.long_window
    predictors = [
        "stock_return",
        f"compound_return_{long_window}m",
        f"volatility_{long_window}m",
        "profitability",
        f"factor_mean_return_{long_window}m",
    ]
    return predictors, model_rows(inputs, predictors).dropna(subset=predictors)
