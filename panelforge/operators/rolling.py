"""Rolling statistics that are null unless the trailing window is full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lag, product, stddev_samp, when

from panelforge.functions.statistics import sharpe_ratio
from panelforge.settings import Windows


class TrailingWindow:
    """Aggregates non-null ``value_col`` per series over the current and ``length - 1`` prior periods.

    ``period_col`` is an integer index of calendar months or panel dates, with at most one row per
    series and period. Any window spanning a missing period yields null. Rows are ordered by
    ``date``, like all other windows over a series, so that they share one sort.
    """

    def __init__(
        self, value_col: str, series_cols: Sequence[str], period_col: str, length: int
    ) -> None:
        series_window = Window.partitionBy(*series_cols).orderBy("date")
        self._value = col(value_col)
        self._frame = series_window.rowsBetween(1 - length, 0)
        self._is_full = (
            col(period_col) - lag(period_col, length - 1).over(series_window)
            == length - 1
        )

    def mean(self) -> Column:
        """Return the arithmetic mean."""
        return self._when_full(avg(self._value))

    def std(self) -> Column:
        """Return the sample standard deviation, which is exactly 0 for constant values."""
        return self._when_full(stddev_samp(self._value))

    def compound_return(self) -> Column:
        """Return the compound return over all periods in the window."""
        return self._when_full(product(self._value + 1)) - 1

    def _when_full(self, aggregate: Column) -> Column:
        return when(self._is_full, aggregate.over(self._frame))


def with_rolling_stats(
    df: DataFrame,
    value_col: str,
    series_cols: Sequence[str],
    period_col: str,
    windows: Windows,
) -> DataFrame:
    """Add all :func:`rolling_stat_names` columns in one pass; Spark prunes any that are unused."""
    short_window = TrailingWindow(value_col, series_cols, period_col, windows.short)
    long_window = TrailingWindow(value_col, series_cols, period_col, windows.long)
    short_mean_col, long_mean_col, compound_col, volatility_col, sharpe_col = (
        rolling_stat_names(windows)
    )
    stats = {
        short_mean_col: short_window.mean(),
        long_mean_col: long_window.mean(),
        compound_col: long_window.compound_return(),
        volatility_col: long_window.std(),
    }
    return df.withColumns(stats).withColumn(
        sharpe_col, sharpe_ratio(long_mean_col, volatility_col)
    )


def rolling_stat_names(windows: Windows) -> list[str]:
    """Return the column names of the rolling statistics.

    The short-window mean comes first, then the long-window mean, compound return, volatility and
    Sharpe ratio.
    """
    long_stats = ("mean", "compound_return", "volatility", "sharpe")
    return [
        f"mean_{windows.short}m",
        *(f"{stat}_{windows.long}m" for stat in long_stats),
    ]
