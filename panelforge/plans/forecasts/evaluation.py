"""Evaluate saved classifier predictions with classification metrics and portfolio backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from panelforge.operators.ranking import Ranker
from panelforge.plans.forecasts.classification import load_or_compute_predictions
from panelforge.plans.inputs import Inputs
from panelforge.plans.signals.checks import long_short_legs
from panelforge.settings import DEFAULTS, Settings


def confidence_threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute prediction counts and quality metrics per test year and confidence threshold."""
    predictions = load_or_compute_predictions(
        Inputs(spark, data_dir, settings), output_dir
    )
    return threshold_metrics(predictions, settings.confidence_thresholds)


def classifier_yearly_auc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the exact ROC AUC, a threshold-independent metric, per test year."""
    predictions = load_or_compute_predictions(
        Inputs(spark, data_dir, settings), output_dir
    )
    return area_under_curve(predictions, Ranker.sized_for(predictions, ["test_year"]))


def prediction_portfolio_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute returns per month and cost level for a long-short portfolio ranked by probability."""
    predictions = load_or_compute_predictions(
        Inputs(spark, data_dir, settings), output_dir
    )
    ranker = Ranker.sized_for(predictions, ["month_end"])
    legs = long_short_legs(
        predictions, ranker, "probability", settings.long_short_cutoff
    )
    return net_returns(legs, settings.transaction_costs)


def confidence() -> Column:
    """Return the probability of the predicted class."""
    return greatest("probability", 1 - col("probability"))


def threshold_metrics(predictions: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute accuracy and Brier score for predictions at or above each confidence threshold."""
    is_correct = (col("predicted") == col("beats_market")).cast("double")
    squared_error = (col("probability") - col("beats_market")) ** 2
    metrics = [
        struct(
            lit(round(threshold * 100)).alias("threshold_pct"),
            count("*").alias("n_rows"),
            avg("beats_market").alias("base_rate"),
            count_if(confidence() >= threshold).alias("n_confident"),
            avg(when(confidence() >= threshold, is_correct)).alias("accuracy"),
            avg(when(confidence() >= threshold, squared_error)).alias("brier_score"),
        )
        for threshold in thresholds
    ]
    yearly_metrics = predictions.groupBy("test_year").agg(
        array(*metrics).alias("metrics")
    )
    return yearly_metrics.select("test_year", inline("metrics"))


def area_under_curve(predictions: DataFrame, ranker: Ranker) -> DataFrame:
    """Compute ROC AUC per group, or null if the group contains only one class.

    Uses the rank-based Mann-Whitney U statistic to avoid pairwise comparisons. Ties count as 0.5.
    """
    ranked = ranker.with_average_rank(predictions, "probability", "rank")
    n_pos = F.sum("beats_market")
    u_per_positive = avg(when(col("beats_market") == 1, col("rank"))) - (n_pos + 1) / 2
    return ranked.groupBy(*ranker.groups).agg(
        count("*").alias("n_rows"),
        avg("beats_market").alias("base_rate"),
        avg("probability").alias("mean_probability"),
        try_divide(u_per_positive, count("*") - n_pos).alias("auc"),
    )


def net_returns(legs: DataFrame, costs: Sequence[float]) -> DataFrame:
    """Compute next-month gross and net returns for equal-weight legs, each with unit exposure.

    ``turnover`` is the sum of absolute changes in target weights, charged at ``cost`` per unit.
    ``only_closes`` flags liquidation-only months, which incur costs but have no holdings and
    should be excluded from strategy averages.
    """
    monthly = gross_returns(legs.withColumn("weight", col("side") / col("leg_size")))
    with_costs = monthly.withColumn(
        "cost", explode(lit([float(cost) for cost in costs]))
    )
    net_return = "gross_return - cost * turnover AS net_return"
    return with_costs.selectExpr("*", net_return, "n_holdings = 0 AS only_closes")


def gross_returns(holdings: DataFrame, portfolio_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_holdings``, ``gross_return`` and ``turnover`` per portfolio and active month."""
    weight_changes = holdings.selectExpr(
        *portfolio_cols,
        "stock_id",
        """stack(2, month_end, weight, weight * next_return,
                    last_day(month_end + 1), -weight, NULL) AS (month_end, change, gain)""",
    )
    trades = weight_changes.groupBy(*portfolio_cols, "month_end", "stock_id").agg(
        F.abs(F.sum("change")).alias("traded"), F.sum("gain").alias("gain")
    )
    return trades.groupBy(*portfolio_cols, "month_end").agg(
        count("gain").alias("n_holdings"),
        coalesce(F.sum("gain"), lit(0.0)).alias("gross_return"),
        F.sum("traded").alias("turnover"),
    )
