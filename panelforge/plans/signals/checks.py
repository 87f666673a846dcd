"""Rank correlations, portfolio sorts and cross-sectional regressions for the stock signals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from panelforge.functions.statistics import (
    correlation,
    positive_fraction,
    sample_std,
    snap_to_zero,
)
from panelforge.operators.ranking import Ranker
from panelforge.operators.regression import fit_least_squares
from panelforge.operators.sparsity import feature_array, feature_name_at
from panelforge.plans.features.panel import feature_groups, model_rows
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.scratch import materialize

MIN_STOCKS_TO_RANK = 5
MIN_STOCKS_TO_REGRESS = 6


def signal_rank_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each signal's monthly rank correlation with next-month returns."""
    signals, values_df, ranker = _signal_values(Inputs(spark, data_dir, settings))
    return _with_signal_names(_monthly_correlations(values_df, ranker), signals)


def signal_long_short_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the top-minus-bottom quintile spread in next-month returns per signal and month."""
    signals, values_df, ranker = _signal_values(Inputs(spark, data_dir, settings))
    return _with_signal_names(
        _monthly_spreads(values_df, ranker, settings.long_short_cutoff), signals
    )


def signal_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each signal's rank correlation and long-short spread across all months.

    The t-statistic treats months as independent, which is appropriate for non-overlapping returns.
    """
    signals, values_df, ranker = _signal_values(Inputs(spark, data_dir, settings))
    monthly_measures = {
        "rank_correlation": _monthly_correlations(values_df, ranker),
        "spread": _monthly_spreads(values_df, ranker, settings.long_short_cutoff),
    }
    correlations_df, spreads_df = (
        df.select("signal", lit(measure).alias("measure"), col(measure).alias("value"))
        for measure, df in monthly_measures.items()
    )
    n_months = count("value")
    mean = avg("value")
    std = sample_std("value")
    summary_df = (
        correlations_df.union(spreads_df)
        .groupBy("signal", "measure")
        .agg(
            n_months.alias("n_months"),
            mean.alias("mean_value"),
            std.alias("std_value"),
            (try_divide(mean, std) * sqrt(n_months)).alias("t_statistic"),
            positive_fraction("value").alias("positive_share"),
        )
    )
    return _with_signal_names(summary_df, signals)


def signal_monthly_regressions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress next-month returns on reversal, momentum and profitability for each month."""
    signals = [
        "stock_return",
        f"compound_return_{settings.long_window}m",
        "profitability",
    ]
    model_df = model_rows(Inputs(spark, data_dir, settings), signals).dropna(
        subset=signals
    )
    fits_df = fit_least_squares(model_df, ["month_end"], signals, "next_return")
    return fits_df.filter(col("n") >= MIN_STOCKS_TO_REGRESS).select(
        "month_end",
        col("n").alias("n_stocks"),
        "intercept",
        *(
            col("slopes")[index].alias(f"slope_{name}")
            for index, name in enumerate(signals)
        ),
        "r_squared",
    )


def rank_correlations(
    df: DataFrame, ranker: Ranker, x_col: str, y_col: str
) -> DataFrame:
    """Compute Spearman's rho for two non-null columns per group, or null if either is constant."""
    ranked_df = ranker.with_average_rank(
        ranker.with_average_rank(df, x_col, "_x"), y_col, "_y"
    )
    correlations_df = ranked_df.groupBy(*ranker.groups).agg(
        count("*").alias("n_stocks"), correlation("_x", "_y").alias("rank_correlation")
    )
    return correlations_df.withColumn(
        "rank_correlation", snap_to_zero("rank_correlation")
    )


def long_short_legs(
    df: DataFrame, ranker: Ranker, value_col: str, cutoff: float
) -> DataFrame:
    """Select the top (``side`` 1) and bottom (``side`` -1) ``cutoff`` fraction of each group.

    Rows are ranked by ``value_col``, with stock id as the tiebreaker. Adds the group's ``n_stocks``
    and its ``leg_size``, which is ``floor(n_stocks * cutoff)``.
    """
    ranked_df = ranker.with_position(df, [value_col, "stock_id"])
    ranked_df = ranked_df.withColumnRenamed("group_size", "n_stocks")
    leg_size = floor(col("n_stocks") * lit(Decimal(str(cutoff)))).cast("long")
    side = expr("int(position > n_stocks - leg_size) - int(position <= leg_size)")
    labeled_df = ranked_df.withColumn("leg_size", leg_size).withColumn("side", side)
    return labeled_df.filter("side <> 0").drop("position")


def _signal_values(inputs: Inputs) -> tuple[list[str], DataFrame, Ranker]:
    """Return the signal names, non-null values by ``signal`` index, and a ranker sized for them."""
    groups = feature_groups(inputs.settings.windows)
    signals = groups["stock"] + groups["accounting"]
    base_cols = ["stock_id", "month_end", "next_return"]
    model_df = materialize(
        model_rows(inputs, signals).select(*base_cols, *signals), "signals"
    )
    unpivoted_df = model_df.select(
        *base_cols, posexplode(feature_array(signals)).alias("signal", "value")
    )
    values_df = unpivoted_df.filter("value IS NOT NULL")
    # A month's row count is an upper bound on each signal's value count and is cheaper to compute.
    sliced = Ranker.sized_for(model_df, ["month_end"]).sliced
    return signals, values_df, Ranker(("signal", "month_end"), sliced)


def _monthly_correlations(values_df: DataFrame, ranker: Ranker) -> DataFrame:
    correlations_df = rank_correlations(values_df, ranker, "value", "next_return")
    return correlations_df.filter(col("n_stocks") >= MIN_STOCKS_TO_RANK)


def _monthly_spreads(values_df: DataFrame, ranker: Ranker, cutoff: float) -> DataFrame:
    legs_df = long_short_legs(values_df, ranker, "value", cutoff)
    returns_df = legs_df.groupBy(*ranker.groups, "n_stocks", "leg_size").agg(
        expr("avg(next_return) FILTER (WHERE side = 1) AS long_return"),
        expr("avg(next_return) FILTER (WHERE side = -1) AS short_return"),
    )
    return returns_df.withColumn("spread", expr("long_return - short_return"))


def _with_signal_names(results_df: DataFrame, signals: Sequence[str]) -> DataFrame:
    return results_df.select(
        feature_name_at(signals, "signal").alias("signal_name"), "*"
    ).drop("signal")
