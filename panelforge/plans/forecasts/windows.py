"""Rolling training windows for each test month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, least, lit, try_divide

from panelforge.functions.months import month_end
from panelforge.plans.features.panel import model_rows
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings


def rolling_train_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date range, size and class balance of each test month's training window."""
    model_df = model_rows(Inputs(spark, data_dir, settings), features=[])
    windows = train_windows(model_df, settings.train_window_months)
    return windows.filter(col("month_end") >= settings.test_start)


def train_windows(df: DataFrame, window_months: int) -> DataFrame:
    """Summarize the preceding ``window_months`` calendar months for each month with data.

    Computes exact distinct stock counts without replicating rows across windows. Each row emits
    a +1 entry event, and a -1 exit event when the stock's next row supersedes it or it leaves the
    window. The count is a running sum of these events over a table with at most one row per month.
    """
    next_observed_month = lead("month").over(
        Window.partitionBy("stock_id").orderBy("month")
    )
    intervals = df.withColumn(
        "exit", least(next_observed_month, col("month") + window_months)
    )
    events = intervals.selectExpr(
        "stack(2, month, 1, beats_market, 1, exit, 0, 0, -1) AS (month, n_rows, n_wins, n_stocks)"
    )
    monthly_counts = events.groupBy("month").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_wins", "n_stocks"))
    )

    train_window = Window.orderBy("month").rangeBetween(-window_months, -1)
    expanding_window = Window.orderBy("month").rangeBetween(
        Window.unboundedPreceding, -1
    )

    def sum_over(column: Column | str, window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(window), lit(0))

    return monthly_counts.select(
        month_end(col("month")).alias("month_end"),
        month_end(col("month") - window_months).alias("train_start"),
        month_end(col("month") - 1).alias("train_end"),
        col("n_rows").alias("n_test"),
        sum_over("n_rows", train_window).alias("n_train"),
        sum_over("n_stocks", expanding_window).alias("n_train_stocks"),
        sum_over((col("n_rows") > 0).cast("int"), train_window).alias("n_train_months"),
        try_divide(
            sum_over("n_wins", train_window), sum_over("n_rows", train_window)
        ).alias("positive_share"),
    ).filter("n_test > 0")
