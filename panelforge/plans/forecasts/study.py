"""Resumable end-to-end backtest pipeline, from raw files to per-strategy performance."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
)

from panelforge.datasets import DATASETS
from panelforge.operators.ranking import Ranker
from panelforge.plans.factors.series import summarize_performance
from panelforge.plans.features.panel import features_panel, model_dataset
from panelforge.plans.forecasts.classification import load_or_compute_predictions
from panelforge.plans.forecasts.evaluation import confidence, gross_returns
from panelforge.plans.inputs import Inputs
from panelforge.plans.preparation.tables import prepare_all_datasets
from panelforge.plans.prepared import PREPARED_TABLES, load_or_build_table
from panelforge.plans.signals.checks import long_short_legs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources import files
from panelforge.sources.parquet import save_table
from panelforge.sources.scratch import new_scratch_path

STRATEGY_KEYS = ["threshold_pct", "cost_bps"]

# Thresholds keyed by integer percent, or costs keyed by integer basis points.
Levels = Mapping[int, float]


def run_backtest_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean, train and backtest; return long-short performance per threshold and cost level.

    Writes the clean tables, ``features_panel``, ``model_dataset``, ``predictions``, ``holdings``,
    ``strategy_returns`` and ``strategy_performance`` to the output directory. A rerun rebuilds
    only tables that are incomplete or whose raw files or relevant settings have changed. For
    example, changing the transaction costs reuses the predictions and holdings.
    """
    thresholds = _build_levels(settings.confidence_thresholds, 100)
    costs = _build_levels(settings.transaction_costs, 10_000)
    cutoff = settings.long_short_cutoff
    output_dir = output_dir or new_scratch_path(spark, "output")
    model_settings = replace(
        settings.for_modelling(), prepared_dir=output_dir, stores_dir=None
    )
    inputs = Inputs(spark, data_dir, model_settings)

    def load_or_run_job(
        job: Callable[..., DataFrame], lineage: dict[str, Any]
    ) -> DataFrame:
        path = files.join(output_dir, job.__name__)
        return load_or_build_table(
            spark,
            path,
            lineage,
            lambda: job(spark, data_dir, output_dir, model_settings),
        )

    def materialize(
        name: str, lineage: dict[str, Any], build: Callable[[], DataFrame]
    ) -> DataFrame:
        path = files.join(output_dir, name)
        return load_or_build_table(
            spark, path, lineage, lambda: save_table(build(), path)
        )

    prepare_all_datasets(spark, data_dir, output_dir, model_settings)
    prepared_lineage = {table.name: inputs.origin(table) for table in PREPARED_TABLES}
    load_or_run_job(
        features_panel, prepared_lineage | {"lag": settings.publication_lag_months}
    )

    lineage = {
        "input": inputs.fingerprint(*DATASETS),
        "settings": asdict(model_settings),
    }
    predictions = load_or_compute_predictions(
        inputs, output_dir, load_or_run_job(model_dataset, lineage)
    )
    lineage |= {"cutoff": cutoff, "thresholds": thresholds}
    holdings_df = materialize(
        "holdings", lineage, lambda: holdings(predictions, thresholds, cutoff)
    )
    lineage |= {"costs": costs}
    monthly_returns = materialize(
        "strategy_returns",
        lineage,
        lambda: strategy_returns(predictions, holdings_df, thresholds, costs),
    )
    return materialize(
        "strategy_performance",
        lineage,
        lambda: strategy_performance(monthly_returns, thresholds, costs),
    )


def holdings(predictions: DataFrame, thresholds: Levels, cutoff: float) -> DataFrame:
    """Build long-short holdings for each confidence threshold and month.

    The legs are the top and bottom ``cutoff`` fractions of the predictions that meet the threshold.
    Each leg is equal-weighted, with weights summing to 1 (long) or -1 (short).
    """
    confident_df = predictions.select(
        "*", _explode_levels(thresholds, "threshold_pct", "threshold")
    ).filter(confidence() >= col("threshold"))
    sliced = Ranker.sized_for(predictions, ["month_end"]).sliced
    ranker = Ranker(("threshold_pct", "month_end"), sliced)
    return long_short_legs(confident_df, ranker, "probability", cutoff).selectExpr(
        *ranker.groups,
        "stock_id",
        "probability",
        "side / leg_size AS weight",
        "next_return",
    )


def strategy_returns(
    predictions: DataFrame, holdings_df: DataFrame, thresholds: Levels, costs: Levels
) -> DataFrame:
    """Compute returns per strategy and prediction month, zero-filling months with no holdings."""
    invested_df = gross_returns(holdings_df, ["threshold_pct"]).filter("n_holdings > 0")
    months = predictions.select("month_end").distinct()
    months = months.withColumn("threshold_pct", explode(lit(list(thresholds))))
    filled_df = months.join(invested_df, ["threshold_pct", "month_end"], "left").fillna(
        0
    )
    return filled_df.select("*", _explode_levels(costs, "cost_bps", "cost")).selectExpr(
        *STRATEGY_KEYS,
        "month_end",
        "n_holdings",
        "gross_return",
        "turnover",
        "gross_return - cost * turnover AS net_return",
    )


def strategy_performance(
    monthly_returns: DataFrame, thresholds: Levels, costs: Levels
) -> DataFrame:
    """Summarize each strategy across all months; with none, counts are 0 and statistics null."""
    return_series = monthly_returns.select(
        struct(*STRATEGY_KEYS).alias("strategy"),
        col("month_end").alias("date"),
        col("net_return").alias("return"),
    )
    performance = summarize_performance(return_series, "strategy").select(
        "strategy.*", "mean_return", "volatility", "sharpe", "max_drawdown"
    )
    activity = monthly_returns.groupBy(*STRATEGY_KEYS).agg(
        count("*").alias("n_months"),
        count_if(col("n_holdings") > 0).alias("n_invested"),
        avg("turnover").alias("mean_turnover"),
    )
    strategies = (
        monthly_returns.sparkSession.range(1)
        .select(explode(lit(list(thresholds))).alias("threshold_pct"))
        .withColumn("cost_bps", explode(lit(list(costs))))
    )
    summary = strategies.join(activity, STRATEGY_KEYS, "left").join(
        performance, STRATEGY_KEYS, "left"
    )
    return summary.fillna(0, ["n_months", "n_invested"]).orderBy(*STRATEGY_KEYS)


def _build_levels(values: Sequence[float], scale: int) -> Levels:
    levels = {round(value * scale): float(value) for value in values}
    if not levels or len(levels) < len(set(values)):
        raise ValueError(
            f"Needed: one or more levels that differ by 1/{scale}, not {values}"
        )
    return levels


def _explode_levels(levels: Levels, label_col: str, value_col: str) -> Column:
    map_args = (lit(item) for pair in levels.items() for item in pair)
    return explode(create_map(*map_args)).alias(label_col, value_col)
