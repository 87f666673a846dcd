"""Statistical helpers that handle edge cases consistently across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    percentile_approx,
    try_divide,
    when,
)

from panelforge.functions.quoting import quoted

# Values this close to zero are treated as floating-point error from returns that cancel out.
ZERO_TOLERANCE = 1e-12


def finite_or_null(value: Column) -> Column:
    """Replace infinity and NaN with null, since Spark orders them above every number."""
    return when(F.abs(value) < float("inf"), value)


def sharpe_ratio(mean: Column | str, volatility: Column | str) -> Column:
    """Return mean / volatility (not annualized, no risk-free rate), or null at zero volatility."""
    return finite_or_null(try_divide(mean, volatility))


def snap_to_zero(name: str) -> Column:
    """Replace values within :data:`ZERO_TOLERANCE` of zero with exactly zero."""
    return expr(f"IF(abs({quoted(name)}) <= {ZERO_TOLERANCE}, 0D, {quoted(name)})")


def sample_std(name: str) -> Column:
    """Aggregate: sample standard deviation; null for one value, exactly 0 for constant values.

    Merging partial aggregates can introduce rounding error even when all values are equal.
    Dividing by that error would produce a huge ratio instead of null.
    """
    value = quoted(name)
    all_equal = f"count({value}) > 1 AND min({value}) = max({value})"
    return expr(f"IF({all_equal}, 0D, stddev_samp({value}))")


def correlation(col1: str, col2: str) -> Column:
    """Aggregate: Pearson correlation of two columns that must be null in the same rows.

    Returns null if either column is constant, where Spark's ``corr`` would fail in ANSI mode or
    return floating-point noise.
    """
    a, b = quoted(col1), quoted(col2)
    both_vary = f"min({a}) < max({a}) AND min({b}) < max({b})"
    corr_sql = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return finite_or_null(expr(f"IF({both_vary}, {corr_sql}, NULL)"))


def count_positive(name: str, threshold: float = 0.0) -> Column:
    """Aggregate: count of values strictly greater than ``threshold``, ignoring nulls."""
    return count_if(col(quoted(name)) > threshold)


def positive_fraction(name: str) -> Column:
    """Aggregate: fraction of non-null values that are strictly positive."""
    return try_divide(count_positive(name), count(quoted(name)))


def approx_percentiles(name: str, percentiles: Sequence[int]) -> list[Column]:
    """Aggregate: approximate percentiles (``p01``, ``p50``, etc.) from a single mergeable sketch.

    Each estimate is an observed value with a relative rank error of at most 0.05%.
    """
    estimates = percentile_approx(
        name, [pct / 100 for pct in percentiles], accuracy=2000
    )
    return [estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)]
