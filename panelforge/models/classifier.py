"""Classifier that predicts whether a stock beats the market next month, with one model per year.

Uses regularised linear discriminant analysis. For signals this weak it is nearly equivalent to
logistic regression, but it needs only moments, so all yearly models are fitted from a single pass.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, exp, expr

from panelforge.models import linear
from panelforge.models.linear import MonthlyMoments
from panelforge.sources.literals import literal_table

MODEL_SCHEMA = f"test_year int, n_train long, {linear.PARAMETER_SCHEMA}"

# Market-wide features have one observation per month, not per stock, so need a much larger penalty.
_STOCK_PENALTY = 0.01
_MARKET_PENALTY = 5.0
# Feature values of this magnitude indicate an upstream overflow and are treated as missing.
_OVERFLOW_LIMIT = 1e100


@dataclass(frozen=True)
class RollingClassifier:
    """Rolling-window classifier over stock-level and ``market_wide`` features.

    ``stock_scales`` maps each stock-level feature to its typical magnitude, which is used to
    softsign-scale it into (-1, 1) so that outliers cannot dominate a fit. The scales are fixed in
    advance and nulls are imputed with the training-window mean, so no later data leaks into a model.
    """

    stock_scales: dict[str, float]
    market_wide: Sequence[str]
    window_months: int

    @property
    def features(self) -> list[str]:
        """Feature names, in the same order as the model slopes."""
        return [*self.market_wide, *self.stock_scales]

    def summarize(self, df: DataFrame) -> MonthlyMoments:
        """Compute monthly moments in one pass over the features, ``month`` and ``beats_market``."""
        feature_exprs = [
            expression
            for name in self.features
            for expression in (
                f"nvl({name}, 0D) AS {name}",
                f"double({name} IS NULL) AS no_{name}",
            )
        ]
        filled_df = self.encode(df).selectExpr(
            "month", *feature_exprs, "double(beats_market) AS label"
        )
        low_cardinality_cols = [
            *self.market_wide,
            *(f"no_{name}" for name in self.features),
        ]
        return MonthlyMoments.of(filled_df, filled_df.columns[1:], low_cardinality_cols)

    def fit(self, history: MonthlyMoments, year: int) -> tuple:
        """Fit the model for ``year`` on the preceding window and return a ``MODEL_SCHEMA`` row."""
        return year, *self.fit_before(history, year * 12)

    def fit_before(self, history: MonthlyMoments, month: int) -> tuple:
        """Fit on the window just before ``month``; return the training row count and parameters."""
        train = history.before(month, self.window_months).mean_imputed()
        penalties = [_MARKET_PENALTY] * len(self.market_wide)
        penalties += [_STOCK_PENALTY] * len(self.stock_scales)
        return train.n, *linear.fit_discriminant(train, penalties).parameters()

    def with_models(self, df: DataFrame, models: Iterable[Sequence]) -> DataFrame:
        """Encode rows and join them to their year's model, dropping years without a model."""
        models_df = literal_table(df.sparkSession, models, MODEL_SCHEMA)
        encoded_df = self.encode(df).withColumn("test_year", F.year("month_end"))
        return encoded_df.join(broadcast(models_df), "test_year")

    def probability(self) -> Column:
        """Return the probability of beating the market, for rows from :meth:`with_models`."""
        return 1 / (1 + exp(-linear.score(self.features)))

    def contributions(self) -> dict[str, Column]:
        """Return each feature's log-odds contribution, for rows from :meth:`with_models`."""
        return dict(zip(self.features, linear.feature_contributions(self.features)))

    def encode(self, df: DataFrame) -> DataFrame:
        """Scale stock-level features, cast the rest to double and set overflowed values to null."""

        def encode_feature(name: str) -> Column:
            scale = self.stock_scales.get(name)
            value_expr = (
                f"{name} / ({scale} + abs({name}))" if scale else f"double({name})"
            )
            return expr(f"IF(abs({name}) < {_OVERFLOW_LIMIT}, {value_expr}, NULL)")

        return df.withColumns({name: encode_feature(name) for name in self.features})
