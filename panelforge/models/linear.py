"""Linear models for many overlapping training windows, fitted from one pass over the data.

Spark aggregates the rows into a mean vector and a scatter matrix per month. The result's size is
bounded by the number of months, and the moments of any month range can be derived from it exactly,
so each refit solves one small linear system regardless of the number of training rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from panelforge.functions.quoting import quoted
from panelforge.operators.regression import COLLINEARITY_TOLERANCE, compute_moments


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and scatter matrix of a sample. The last column is the target."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def pool(cls, partials: Sequence[Moments], width: int) -> Moments:
        """Merge partial moments; a constant column keeps a scatter of exactly 0."""
        if not partials:
            return cls(0, np.zeros(width), np.zeros((width, width)))
        counts = np.array([partial.n for partial in partials])
        offsets = np.array([partial.mean for partial in partials]) - partials[0].mean
        mean_offset = counts @ offsets / counts.sum()
        between_scatter = (offsets - mean_offset).T * counts @ (offsets - mean_offset)
        within_scatter = np.sum([partial.scatter for partial in partials], axis=0)
        return cls(
            int(counts.sum()),
            partials[0].mean + mean_offset,
            within_scatter + between_scatter,
        )

    def mean_imputed(self) -> Moments:
        """Return the moments after imputing missing feature values with the observed mean.

        Each feature must be a pair of columns: its zero-filled value, then a 0/1 missing indicator.
        """
        width = len(self.mean) // 2 + 1
        transform = np.zeros((width, len(self.mean)))
        transform[-1, -1] = 1
        for i in range(width - 1):
            filled_mean, missing_rate = self.mean[2 * i : 2 * i + 2]
            fill_value = filled_mean / (1 - missing_rate) if missing_rate < 1 else 0.0
            transform[i, 2 * i : 2 * i + 2] = 1, fill_value
        scatter = transform @ self.scatter @ transform.T
        # Cancellation leaves rounding error in a constant feature; do not treat it as variance.
        has_variance = (
            np.diag(scatter) > COLLINEARITY_TOLERANCE * np.diag(self.scatter)[::2]
        )
        return Moments(
            self.n,
            transform @ self.mean,
            scatter * np.outer(has_variance, has_variance),
        )


@dataclass(frozen=True)
class MonthlyMoments:
    """Moments of each non-empty month, keyed by month number."""

    width: int
    by_month: Mapping[int, Moments]

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], coarse: Sequence[str] = ()
    ) -> MonthlyMoments:
        """Compute the moments of ``columns``, which must be non-null, per ``month``.

        ``coarse`` lists columns with only one or two values per month, such as market-wide features
        and flags. Grouping by them is far cheaper than computing their cross-products per row.
        """
        value_cols = [name for name in columns if name not in coarse]
        column_order = [[*value_cols, *coarse].index(name) for name in columns]
        partials: dict[int, list[Moments]] = {}
        for group in (
            compute_moments(df, ["month", *coarse], value_cols).toArrow().to_pylist()
        ):
            mean = np.array(
                [*group["mean"], *(group[name] for name in coarse)], dtype=float
            )
            scatter = np.zeros((len(columns), len(columns)))
            scatter[: len(value_cols), : len(value_cols)] = group["scatter"]
            partial = Moments(
                group["n"],
                mean[column_order],
                scatter[np.ix_(column_order, column_order)],
            )
            partials.setdefault(group["month"], []).append(partial)
        width = len(columns)
        return cls(
            width,
            {month: Moments.pool(partials[month], width) for month in sorted(partials)},
        )

    def span(self, start_month: int, n_months: int) -> Moments:
        """Pool the moments of ``n_months`` months starting at month number ``start_month``."""
        months = [
            month
            for month in range(start_month, start_month + n_months)
            if month in self.by_month
        ]
        return Moments.pool([self.by_month[month] for month in months], self.width)

    def before(self, month: int, n_months: int) -> Moments:
        """Pool the moments of the ``n_months`` months immediately before ``month``."""
        return self.span(month - n_months, n_months)


@dataclass(frozen=True)
class LinearModel:
    """A linear model that predicts ``level + slopes @ (features - centers)``."""

    level: float
    centers: np.ndarray
    slopes: np.ndarray

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors over the sample summarised by ``moments``."""
        weights = np.append(-self.slopes, 1.0)
        bias = (
            moments.mean[-1]
            - self.level
            - self.slopes @ (moments.mean[:-1] - self.centers)
        )
        return float(
            max(weights @ moments.scatter @ weights, 0.0) + moments.n * bias**2
        )

    def parameters(self) -> tuple[float, list[float], list[float]]:
        """Return the model parameters as a row matching :data:`PARAMETER_SCHEMA`."""
        return float(self.level), self.centers.tolist(), self.slopes.tolist()


PARAMETER_SCHEMA = "level double, centers array<double>, slopes array<double>"


def feature_contributions(features: Sequence[str]) -> list[Column]:
    """Return each feature's contribution (0 if null), for rows joined to model parameters."""
    return [
        expr(f"coalesce(slopes[{i}] * ({quoted(name)} - centers[{i}]), 0D)")
        for i, name in enumerate(features)
    ]


def score(features: Sequence[str]) -> Column:
    """Return the prediction for rows joined to model parameters, or null if there is no model."""
    return sum(feature_contributions(features), col("level"))


def fit_least_squares(train: Moments) -> LinearModel | None:
    """Fit OLS with an intercept, or return None if the coefficients are not unique."""
    norms = np.sqrt(np.diag(train.scatter)[:-1])
    if not (norms.all() and np.isfinite(train.scatter).all()):
        return None
    correlation = train.scatter[:-1, :-1] / np.outer(norms, norms)
    return (
        fit_ridge(train, 0.0)
        if np.linalg.eigvalsh(correlation)[0] > COLLINEARITY_TOLERANCE
        else None
    )


def fit_ridge(train: Moments, penalty: float | Sequence[float]) -> LinearModel:
    """Minimise the mean squared error plus ``penalty`` times the squared standardised slopes.

    The intercept is unpenalised, constant features get slope 0, and ``penalty`` may be per feature.
    """
    norms = np.sqrt(np.diag(train.scatter)[:-1])
    active = np.flatnonzero((norms > 0) & np.isfinite(norms))
    scale = norms[active]
    normal_matrix = train.scatter[np.ix_(active, active)] / np.outer(scale, scale)
    normal_matrix += np.diag(np.broadcast_to(penalty, norms.shape)[active])
    slopes = np.zeros(len(norms))
    slopes[active] = (
        np.linalg.solve(normal_matrix, train.scatter[active, -1] / scale) / scale
    )
    return LinearModel(train.mean[-1], train.mean[:-1], slopes)


def fit_discriminant(train: Moments, penalty: float | Sequence[float]) -> LinearModel:
    """Fit a regularised linear discriminant to a 0/1 target, predicting the log-odds of class 1.

    The discriminant is the regression on the label, scaled by its inverse residual variance and
    centred between the class means. With fewer than two classes the log-odds are 0.
    """
    positive_rate = train.mean[-1]
    if not 0 < positive_rate < 1:
        return LinearModel(0.0, train.mean[:-1], np.zeros(len(train.mean) - 1))
    regression = fit_ridge(train, penalty)
    inverse_variance = train.n / max(
        regression.squared_error(train), COLLINEARITY_TOLERANCE * train.n
    )
    class_separation = (
        regression.slopes @ train.scatter[:-1, -1] / train.scatter[-1, -1]
    )
    intercept = np.log(
        positive_rate / (1 - positive_rate)
    ) + inverse_variance * class_separation * (positive_rate - 0.5)
    return LinearModel(
        intercept, regression.centers, inverse_variance * regression.slopes
    )
