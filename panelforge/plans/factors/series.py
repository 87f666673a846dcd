"""Time-series statistics of factor returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lag, lit, when

from panelforge.functions.statistics import positive_fraction, sample_std, sharpe_ratio
from panelforge.operators.panel_dates import join_calendar
from panelforge.operators.regimes import has_regime, regimes_on_all_dates
from panelforge.operators.rolling import rolling_stat_names, with_rolling_stats
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings, Windows


def factor_rolling_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the per-factor rolling means, volatility and Sharpe ratio used for regime features.

    Windows are measured in panel dates. A statistic is null if any return in its window is missing.
    """
    inputs = Inputs(spark, data_dir, settings)
    return rolling_stats(
        inputs.factor_returns(), inputs.factor_calendar(), settings.windows
    )


def rolling_mean(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each factor's mean return over the short and long windows."""
    mean_cols = f"mean_{settings.short_window}m", f"mean_{settings.long_window}m"
    return factor_rolling_stats(spark, data_dir, settings).select(
        "factor_name", "date", *mean_cols
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each factor's sample standard deviation over the long window."""
    stats = factor_rolling_stats(spark, data_dir, settings)
    return stats.select("factor_name", "date", f"volatility_{settings.long_window}m")


def rolling_sharpe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each factor's Sharpe ratio over the long window, or null if volatility is zero."""
    stats = factor_rolling_stats(spark, data_dir, settings)
    return stats.select("factor_name", "date", f"sharpe_{settings.long_window}m")


def factor_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each factor's overall mean, volatility, Sharpe ratio, win rate and max drawdown."""
    return summarize_performance(Inputs(spark, data_dir, settings).factor_returns())


def factor_returns_by_regime(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each factor's returns after up and down regimes to assess regime persistence."""
    return returns_by_regime(
        Inputs(spark, data_dir, settings).factor_returns(), settings.windows
    )


def rolling_stats(
    returns: DataFrame, calendar: DataFrame, windows: Windows
) -> DataFrame:
    """Add rolling statistics to cleaned factor returns, using the dates in ``calendar``."""
    indexed = join_calendar(returns, calendar)
    stats = with_rolling_stats(
        indexed, "return", ["factor_name"], "date_number", windows
    )
    # Long-short portfolios have zero net investment, so their returns are not compounded.
    stat_cols = [
        name for name in rolling_stat_names(windows) if not name.startswith("compound")
    ]
    return stats.select("factor_name", "date", "return", *stat_cols)


def summarize_performance(
    returns: DataFrame, key_col: str = "factor_name"
) -> DataFrame:
    """Compute performance statistics per series from ``date`` and ``return``, ignoring gaps.

    ``max_drawdown`` is the largest peak-to-trough decline in the cumulative sum, which starts at 0.
    """
    window = (
        Window.partitionBy(key_col)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = returns.withColumn("level", F.sum("return").over(window))
    peak = greatest(F.max("level").over(window), lit(0.0))
    return (
        cumulative.withColumn("drawdown", peak - col("level"))
        .groupBy(key_col)
        .agg(
            count("*").alias("n_obs"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            avg("return").alias("mean_return"),
            sample_std("return").alias("volatility"),
            sharpe_ratio(avg("return"), sample_std("return")).alias("sharpe"),
            positive_fraction("return").alias("positive_share"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def returns_by_regime(returns: DataFrame, windows: Windows) -> DataFrame:
    """Summarise each factor's returns by the regime of the previous panel date.

    The regime is ``up`` if the long-window mean factor return is positive, otherwise ``down``.
    Regimes are not forward-filled: returns after a date without regime features are excluded.
    """
    is_up = col(f"factor_mean_return_{windows.long}m") > 0
    regime = when(has_regime(windows), when(is_up, "up").otherwise("down"))
    lagged_regimes = regimes_on_all_dates(returns, windows).select(
        "date", lag(regime).over(Window.orderBy("date")).alias("regime")
    )
    return (
        join_calendar(returns, lagged_regimes.dropna())
        .groupBy("factor_name", "regime")
        .agg(
            count("*").alias("n_obs"),
            avg("return").alias("mean_return"),
            sample_std("return").alias("volatility"),
            positive_fraction("return").alias("positive_share"),
        )
    )
