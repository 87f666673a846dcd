"""Out-of-sample probabilities that a stock beats the market, and feature importance."""

import json
import logging
from dataclasses import asdict
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from panelforge.datasets import DATASETS
from panelforge.functions.months import month_number, month_number_of
from panelforge.models.classifier import RollingClassifier
from panelforge.models.linear import MonthlyMoments
from panelforge.plans.features.panel import feature_groups, model_rows
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.resumable import ResumableTable
from panelforge.sources.scratch import materialize, output_path

log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    "stock_id long, month_end date, train_end date, n_train long, beats_market int, "
    "probability double, predicted int, next_return double, test_year int"
)
YEARS_PER_STEP = 10

# Typical magnitudes of monthly return, annual return, volatility, profitability and leverage.
_STOCK_SCALES = (0.3, 1.0, 0.3, 0.1, 1.0)


def rolling_classifier_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save each test row's predicted probability of beating the market next month.

    One model is trained per calendar year, on the window ending the previous December.
    """
    predictions = load_or_compute_predictions(
        Inputs(spark, data_dir, settings), output_dir
    )
    return predictions.drop("next_return", "test_year")


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the importance of each feature and feature group per test year.

    ``importance`` is a feature's mean absolute log-odds contribution over the year's rows. For a
    linear model, the contribution is the exact Shapley value relative to the training mean.
    ``share`` and ``group_share`` are fractions of the year's total, or null if the total is zero.
    """
    classifier, rows, moments = _training_data(Inputs(spark, data_dir, settings))
    models = [classifier.fit(moments, year) for year in _test_years(moments, settings)]
    contributions = classifier.contributions()
    importances = [
        struct(
            lit(group).alias("feature_group"),
            lit(name).alias("feature"),
            avg(F.abs(contributions[name])).alias("importance"),
        )
        for group, names in feature_groups(settings.windows).items()
        for name in names
    ]
    yearly_stats = (
        classifier.with_models(rows.filter("is_test"), models)
        .groupBy("test_year")
        .agg(count("*").alias("n_rows"), array(*importances).alias("features"))
    )
    year_total = F.sum("importance").over(Window.partitionBy("test_year"))
    group_total = F.sum("importance").over(
        Window.partitionBy("test_year", "feature_group")
    )
    return (
        yearly_stats.select("test_year", "n_rows", inline("features"))
        .withColumn("share", try_divide("importance", year_total))
        .withColumn("group_share", try_divide(group_total, year_total))
    )


def load_or_compute_predictions(
    inputs: Inputs, output_dir: str | None, dataset: DataFrame | None = None
) -> DataFrame:
    """Load the predictions table, first training and scoring any missing years.

    Years are checkpointed in batches so an interrupted run can resume. Changing the inputs or
    settings triggers a full recompute. Pass ``dataset`` to reuse a saved modelling table built
    from the same inputs.
    """
    settings = inputs.settings
    cache_key = json.dumps(
        [inputs.fingerprint(*DATASETS), asdict(settings)], default=str
    )
    path = output_path(inputs.spark, output_dir, "predictions")
    table = ResumableTable(
        inputs.spark, path, PREDICTION_SCHEMA, "test_year", cache_key
    )
    if not table.is_complete:
        classifier, rows, moments = _training_data(inputs, dataset)
        pending = [
            year
            for year in _test_years(moments, settings)
            if year not in table.finished
        ]
        for years in batched(pending, YEARS_PER_STEP):
            log.info("Training the models of %s", years)
            models = [classifier.fit(moments, year) for year in years]
            in_batch = col("month").between(years[0] * 12, years[-1] * 12 + 11)
            table.add(
                predict(classifier, rows.filter(col("is_test") & in_batch), models),
                years,
            )
        table.complete()
    return table.read()


def build_classifier(settings: Settings) -> RollingClassifier:
    """Build a classifier that uses all features in the modelling table."""
    groups = feature_groups(settings.windows)
    scales = dict(
        zip(groups["stock"] + groups["accounting"], _STOCK_SCALES, strict=True)
    )
    return RollingClassifier(scales, groups["regime"], settings.train_window_months)


def predict(
    classifier: RollingClassifier, rows: DataFrame, models: list[tuple]
) -> DataFrame:
    """Score each modelling row with the model for its year."""
    joined = classifier.with_models(rows, models)
    return joined.withColumn("probability", classifier.probability()).selectExpr(
        "stock_id",
        "month_end",
        "make_date(test_year - 1, 12, 31) AS train_end",
        "n_train",
        "beats_market",
        "probability",
        "int(probability >= 0.5) AS predicted",
        "next_return",
        "test_year",
    )


def _training_data(
    inputs: Inputs, dataset: DataFrame | None = None
) -> tuple[RollingClassifier, DataFrame, MonthlyMoments]:
    classifier = build_classifier(inputs.settings)
    if dataset is None:
        rows = materialize(model_rows(inputs, classifier.features), "model-rows")
    else:
        rows = dataset.withColumn("month", month_number("month_end"))
    return classifier, rows, classifier.summarize(rows)


def _test_years(moments: MonthlyMoments, settings: Settings) -> list[int]:
    first_month = month_number_of(settings.test_start)
    return sorted({month // 12 for month in moments.by_month if month >= first_month})
