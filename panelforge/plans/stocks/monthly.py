"""The monthly stock panel, with trailing features and forward-looking targets per stock.

All windows are partitioned by stock, so they reuse the shuffle from the minimum history filter.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lag,
    last_day,
    lead,
    row_number,
    try_divide,
    var_pop,
    when,
)

from panelforge.functions.cells import to_number
from panelforge.functions.months import month_number
from panelforge.functions.statistics import snap_to_zero
from panelforge.operators.headers import normalize_header, add_missing_columns
from panelforge.operators.rolling import rolling_stat_names, with_rolling_stats
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings, Windows

MARKET_CAP_HEADER = "mthcap"


def monthly_stock_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reduce the clean panel to each stock's latest row per calendar month."""
    return by_month(Inputs(spark, data_dir, settings).stock_panel()).select(
        "stock_id",
        "month_end",
        "date",
        "n_dates",
        "stock_return",
        "mkt_return",
        "price",
        "market_cap",
        "firm_id",
        "siccd",
    )


def investable_universe(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the clean panel by sample period, minimum price and minimum market cap."""
    panel_df = with_market_cap(Inputs(spark, data_dir, settings).stock_panel())
    investable_df = add_missing_columns(panel_df, ["price"], "double").filter(
        is_investable(settings)
    )
    return investable_df.select(
        "stock_id", "date", "stock_return", "price", "market_cap"
    )


def stock_rolling_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trailing mean and compound return, volatility and Sharpe ratio per stock-month."""
    monthly_df = by_month(Inputs(spark, data_dir, settings).stock_panel())
    features_df = with_trailing_returns(monthly_df, settings.windows)
    return features_df.select(
        "stock_id", "month_end", *rolling_stat_names(settings.windows)
    )


def next_month_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build model targets per stock-month: next month's return and whether it beats the market."""
    targets_df = with_targets(by_month(Inputs(spark, data_dir, settings).stock_panel()))
    return targets_df.select(
        "stock_id", "month_end", "next_return", "next_excess_return", "beats_market"
    )


def rolling_market_beta(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each stock's market beta over a trailing five-year window."""
    beta_df = with_market_beta(
        by_month(Inputs(spark, data_dir, settings).stock_panel())
    )
    return beta_df.select("stock_id", "month_end", "n_obs", "beta", "alpha")


def by_month(panel_df: DataFrame) -> DataFrame:
    """Return each stock's latest row per month, without compounding returns within the month.

    Adds ``month``, ``month_end``, ``market_cap`` and ``n_dates``, the stock's row count that month.
    Optional columns used by the monthly jobs are null if missing from the source file.
    """
    panel_df = add_missing_columns(panel_df, ["mkt_return", "price"], "double")
    panel_df = add_missing_columns(panel_df, ["firm_id", "siccd"], "string")
    stock_window = Window.partitionBy("stock_id").orderBy("date")
    month_end = last_day("date")
    flagged_df = panel_df.withColumns(
        {
            "_place": row_number().over(stock_window),
            "_closes_month": ~lead(month_end).over(stock_window).eqNullSafe(month_end),
        }
    )
    monthly_df = flagged_df.filter("_closes_month").withColumns(
        {
            "month": month_number("date"),
            "month_end": month_end,
            "n_dates": (col("_place") - lag("_place", 1, 0).over(stock_window)).cast(
                "long"
            ),
        }
    )
    return with_market_cap(monthly_df.drop("_place", "_closes_month"))


def with_market_cap(panel_df: DataFrame) -> DataFrame:
    """Parse ``market_cap`` from the panel's passthrough string column, or use null if absent."""
    header = next(
        (
            name
            for name in panel_df.columns
            if normalize_header(name) == MARKET_CAP_HEADER
        ),
        None,
    )
    return panel_df.withColumn(
        "market_cap", to_number(header) if header else expr("double(NULL)")
    )


def is_investable(settings: Settings) -> Column:
    """Build the investability predicate. It applies per row, so a stock may exit and re-enter."""
    in_sample = (
        col("date").cast("date").between(settings.sample_start, settings.sample_end)
    )
    investable = in_sample & (col("price") >= settings.min_price)
    if settings.min_market_cap is None:
        return investable
    return investable & (col("market_cap") >= settings.min_market_cap)


def with_trailing_returns(monthly_df: DataFrame, windows: Windows) -> DataFrame:
    """Add rolling statistics over calendar months, null if any month in the window is missing."""
    stats_df = with_rolling_stats(
        monthly_df, "stock_return", ["stock_id"], "month", windows
    )
    return stats_df.withColumns(
        {name: snap_to_zero(name) for name in rolling_stat_names(windows)}
    )


def with_targets(monthly_df: DataFrame) -> DataFrame:
    """Add targets from the next calendar month, null if the stock has no row for that month."""
    excess_return = col("stock_return") - col("mkt_return")
    targets = {
        "next_return": adjacent_month_value("stock_return", 1),
        "next_excess_return": adjacent_month_value(excess_return, 1),
    }
    beats_market = (col("next_excess_return") > 0).cast("int")
    return monthly_df.withColumns(targets).withColumn("beats_market", beats_market)


def adjacent_month_value(value: Column | str, offset: int) -> Column:
    """Return a stock's ``value`` for the next (``offset`` 1) or previous (-1) month, or null."""
    stock_window = Window.partitionBy("stock_id").orderBy("date")
    is_adjacent = lead("month", offset).over(stock_window) == col("month") + offset
    return when(is_adjacent, lead(value, offset).over(stock_window))


def with_market_beta(
    monthly_df: DataFrame, months: int = 60, min_obs: int = 24
) -> DataFrame:
    """Add a rolling OLS fit of stock return on market return. The window may contain gaps.

    ``beta`` and ``alpha`` are null if there are fewer than ``min_obs`` market returns or their
    variance is zero.
    """
    rolling_window = (
        Window.partitionBy("stock_id").orderBy("month").rangeBetween(1 - months, 0)
    )
    aggregates = {
        "n_obs": count("mkt_return"),
        "_covariance": covar_pop("stock_return", "mkt_return"),
        "_variance": var_pop("mkt_return"),
        "_market": avg("mkt_return"),
        "_stock": avg(when(col("mkt_return").isNotNull(), col("stock_return"))),
    }
    stats_df = monthly_df.withColumns(
        {name: agg.over(rolling_window) for name, agg in aggregates.items()}
    )
    beta = when(col("n_obs") >= min_obs, try_divide("_covariance", "_variance"))
    coefficients = {"beta": beta, "alpha": col("_stock") - beta * col("_market")}
    return stats_df.withColumns(coefficients).drop(
        "_covariance", "_variance", "_market", "_stock"
    )
