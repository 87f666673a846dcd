"""Length and completeness checks for each stock's history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    nth_value,
)

from panelforge.datasets import STOCKS
from panelforge.functions.months import month_number
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings


def stock_history_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each stock's history length, gaps and whether it meets the minimum history."""
    month = month_number("date")
    month_diff = month - lag(month).over(Window.partitionBy("stock_id").orderBy("date"))
    stocks_df = Inputs(spark, data_dir, settings).unique(STOCKS)
    gap = greatest(col("step") - 1, lit(0)).cast("long")
    return (
        stocks_df.withColumn("step", coalesce(month_diff, lit(1)))
        .groupBy("stock_id")
        .agg(
            count("*").alias("n_obs"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if(col("step") > 0).alias("n_months"),
            count_if(gap > 0).alias("n_gaps"),
            F.sum(gap).alias("n_missing_months"),
            F.max(gap).alias("longest_gap"),
            (count("*") >= settings.min_history).alias("kept"),
        )
    )


def point_in_time_history_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Include each stock only from the date it reaches the minimum history, avoiding look-ahead.

    The standard filter keeps a stock's first months based on later observations, which introduces
    survivorship bias into backtests. Here, later data never affects an earlier row.
    """
    stock_window = Window.partitionBy("stock_id").orderBy("date")
    cumulative_window = stock_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts_df = (
        Inputs(spark, data_dir, settings)
        .unique(STOCKS)
        .select(
            "stock_id",
            "date",
            "stock_return",
            "price",
            count("*").over(cumulative_window).alias("n_so_far"),
            nth_value("date", settings.min_history)
            .over(cumulative_window)
            .alias("eligible_since"),
        )
    )
    return running_counts_df.filter(col("n_so_far") >= settings.min_history)
