"""Train a classifier once on the sample's final window and score subsequent months."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, lit

from panelforge.datasets import DATASETS
from panelforge.functions.months import month_end, month_number_of
from panelforge.models.classifier import RollingClassifier
from panelforge.models.linear import PARAMETER_SCHEMA
from panelforge.plans.features.panel import model_rows
from panelforge.plans.forecasts.classification import build_classifier
from panelforge.plans.inputs import Inputs
from panelforge.plans.prepared import load_or_build_table
from panelforge.plans.stocks.monthly import by_month, with_targets
from panelforge.plans.updates.feature_panel import refresh_features_panel
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.literals import literal_table
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import new_scratch_path

_KEYS = ["stock_id", "month_end"]
_MODEL_SCHEMA = (
    "market_wide array<string>, stock_level array<string>, stock_scales array<double>, "
    f"window_months int, n_train long, {PARAMETER_SCHEMA}"
)


def score_new_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the feeds and save each post-sample stock-month's probability of beating the market.

    The model is trained on the main files only. It is saved as ``scoring_model`` and reused until
    those files or the settings change. All rows at or above the minimum price are scored, even
    those with null features. ``beats_market`` is null where the outcome is not yet known.
    """
    output_dir = output_dir or new_scratch_path(spark, "output")
    panel = refresh_features_panel(spark, data_dir, output_dir, settings)

    inputs = Inputs(spark, data_dir, replace(settings.for_modelling(), stores_dir=None))
    cache_key = {
        "input": inputs.fingerprint(*DATASETS),
        "settings": asdict(inputs.settings),
    }
    # The fingerprint already covers the main files; renaming a feed must not trigger retraining.
    del cache_key["settings"]["files"]
    path = files.join(output_dir, "scoring_model")
    model = load_or_build_table(
        spark, path, cache_key, lambda: save_table(train_model(inputs), path)
    )

    cutoff = last_day(lit(settings.sample_end))
    new_rows = panel.filter(
        (col("month_end") > cutoff) & (col("price") >= settings.min_price)
    )
    stocks = Inputs(
        spark, data_dir, replace(settings, stores_dir=output_dir)
    ).stock_panel()
    targets = with_targets(by_month(stocks.filter(col("date").cast("date") > cutoff)))
    rows = new_rows.join(targets.select(*_KEYS, "beats_market"), _KEYS, "left")
    scores = score(rows, model).select(
        *_KEYS, "n_train", "beats_market", "probability", "predicted"
    )
    return save_table(scores, files.join(output_dir, "scores"))


def train_model(inputs: Inputs) -> DataFrame:
    """Train on the sample's final window and return all scoring parameters as a single row.

    ``stock_scales`` are used to compress the stock-level features and ``centers`` to impute nulls.
    """
    classifier = build_classifier(inputs.settings)
    last_month = month_number_of(inputs.settings.sample_end)
    in_window = col("month") > last_month - classifier.window_months
    moments = classifier.summarize(
        model_rows(inputs, classifier.features).filter(in_window)
    )
    model_row = (
        list(classifier.market_wide),
        list(classifier.stock_scales),
        list(classifier.stock_scales.values()),
        classifier.window_months,
        *classifier.fit_before(moments, last_month + 1),
    )
    table = literal_table(inputs.spark, [model_row], _MODEL_SCHEMA)
    return table.withColumn("train_end", month_end(lit(last_month)))


def score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``n_train``, ``probability`` and ``predicted`` using a model from :func:`train_model`.

    Each score depends only on the model and the row's own features. Feature columns are dropped.
    """
    model_row = model.first()
    scales = dict(zip(model_row.stock_level, model_row.stock_scales, strict=True))
    classifier = RollingClassifier(
        scales, model_row.market_wide, model_row.window_months
    )
    parameters = {name: lit(model_row[name]) for name in ("level", "centers", "slopes")}
    return (
        classifier.encode(rows)
        .withColumns(parameters)
        .withColumn("n_train", lit(model_row.n_train).cast("long"))
        .withColumn("probability", classifier.probability())
        .withColumn("predicted", (col("probability") >= 0.5).cast("int"))
        .drop(*parameters, *classifier.features)
    )
