"""Build the feature panel and the modelling table, which adds targets and a time-based split."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, when, year

from panelforge.operators.headers import add_missing_columns
from panelforge.operators.regimes import regime_feature_names
from panelforge.plans.features.merges import with_regimes, with_lagged_fundamentals
from panelforge.plans.inputs import Inputs
from panelforge.plans.stocks.monthly import (
    by_month,
    is_investable,
    with_targets,
    with_trailing_returns,
)
from panelforge.settings import DEFAULTS, Settings, Windows
from panelforge.sources import files
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import output_path

# Each accounting feature is a report line item divided by total assets.
_ASSETS_COLUMN = "atq"
_RATIO_NUMERATORS = {"profitability": "niq", "leverage": "ltq"}


def features_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the stock, accounting and regime features for every stock-month.

    Features are not scaled, clipped or imputed, and use no data dated after the month end.
    """
    panel = panel_rows(Inputs(spark, data_dir, settings))
    return save_table(panel, output_path(spark, output_dir, "features_panel"))


def model_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the investable stock-months with their features, targets and the train/test split.

    The table is partitioned by year and sorted by month within each partition, so
    :func:`read_months` can skip data outside the requested range.
    """
    rows = model_rows(
        Inputs(spark, data_dir, settings), feature_names(settings.windows)
    )
    by_year = (
        rows.drop("month")
        .withColumn("year", year("month_end"))
        .hint("rebalance", "year")
    )
    ordered = by_year.sortWithinPartitions("year", "month_end", "stock_id")
    path = output_path(spark, output_dir, "model_dataset")
    return save_table(ordered, path, partition_by=["year"]).drop("year")


def read_months(spark: SparkSession, path: str, start: date, end: date) -> DataFrame:
    """Read saved modelling rows with ``month_end`` between ``start`` and ``end``, inclusive."""
    pruned = files.load(spark.read, path).filter(
        col("year").between(start.year, end.year)
    )
    return pruned.filter(col("month_end").between(start, end)).drop("year")


def feature_groups(windows: Windows) -> dict[str, list[str]]:
    """Return feature names grouped by source dataset."""
    long_window = windows.long
    return {
        "stock": [
            "stock_return",
            f"compound_return_{long_window}m",
            f"volatility_{long_window}m",
        ],
        "accounting": list(_RATIO_NUMERATORS),
        "regime": regime_feature_names(windows),
    }


def feature_names(windows: Windows) -> list[str]:
    """Return all thirteen feature names in output column order."""
    return [name for names in feature_groups(windows).values() for name in names]


def panel_rows(inputs: Inputs) -> DataFrame:
    features = feature_names(inputs.settings.windows)
    return stock_months(inputs, features).select(
        "stock_id", "month_end", "price", *features
    )


def stock_months(inputs: Inputs, features: list[str]) -> DataFrame:
    """Return all stock-months with targets and ``features``, reading only the required files."""
    settings = inputs.settings
    groups = feature_groups(settings.windows)
    rows = with_targets(
        with_trailing_returns(by_month(inputs.stock_panel()), settings.windows)
    )
    if ratios := [name for name in groups["accounting"] if name in features]:
        report_cols = [_ASSETS_COLUMN, *(_RATIO_NUMERATORS[name] for name in ratios)]
        reports = add_missing_columns(
            inputs.fundamentals(only=report_cols), report_cols, "double"
        )
        reports = reports.select("cusip", "date", *map(_ratio_to_assets, ratios))
        rows = with_lagged_fundamentals(rows, reports, settings.publication_lag_months)
    if set(groups["regime"]) & set(features):
        rows = with_regimes(rows, inputs.regimes())
    return rows


def model_rows(inputs: Inputs, features: list[str]) -> DataFrame:
    """Return labelled, investable stock-months with ``features`` and ``month``.

    The filter is applied last, so low-priced or out-of-period months still contribute to trailing
    features and targets.
    """
    settings = inputs.settings
    is_eligible = is_investable(settings) & col("beats_market").isNotNull()
    is_test = (col("month_end") >= settings.test_start).alias("is_test")
    return (
        stock_months(inputs, features)
        .filter(is_eligible)
        .select(
            "stock_id",
            "month",
            "month_end",
            is_test,
            *features,
            "next_return",
            "beats_market",
        )
    )


def _ratio_to_assets(name: str) -> Column:
    return when(
        col(_ASSETS_COLUMN) > 0, try_divide(_RATIO_NUMERATORS[name], _ASSETS_COLUMN)
    ).alias(name)
