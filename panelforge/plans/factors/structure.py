"""Factor structure analysis: principal components, factor clusters and market states."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    expr,
    posexplode,
    row_number,
    struct,
)

from panelforge.functions.arrays import l2_norm
from panelforge.functions.statistics import finite_or_null
from panelforge.models.clustering import k_means
from panelforge.models.decomposition import principal_components
from panelforge.operators.cleaning import with_pushdown_barrier
from panelforge.operators.panel_dates import centered_vectors, join_calendar
from panelforge.operators.regimes import regime_feature_names
from panelforge.plans.inputs import Inputs
from panelforge.settings import DEFAULTS, Settings
from panelforge.sources.literals import literal_table
from panelforge.sources.scratch import materialize


def factor_principal_components(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    n_components: int = 3,
) -> DataFrame:
    """Compute per-date scores for the leading principal components of factor returns.

    Each factor is mean-centred but not scaled. Missing returns are filled with 0 after centring.
    """
    inputs = Inputs(spark, data_dir, settings)
    calendar = materialize(inputs.factor_calendar(), "calendar")
    vectors = centered_vectors(
        inputs.factor_returns(), calendar, "factor_name", "return"
    )
    pca_result = principal_components(vectors, width=calendar.count(), k=n_components)
    components = literal_table(
        spark,
        [
            (n, pc.direction.tolist(), pc.variance_share)
            for n, pc in enumerate(pca_result, 1)
        ],
        "component int, scores array<double>, variance_share double",
    )
    scores = components.select("*", posexplode("scores").alias("place", "score"))
    indexed_scores = scores.withColumn("date_number", col("place") + 1)
    dated_scores = join_calendar(indexed_scores, calendar, on="date_number")
    return dated_scores.select("component", "date", "score", "variance_share")


def factor_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    n_clusters: int = 8,
) -> DataFrame:
    """Cluster correlated factors with k-means, numbering clusters by their minimum factor name.

    Return vectors are centred and L2-normalised, so distance reflects correlation rather than
    volatility. Constant factors and those with less than the minimum history are excluded.
    """
    inputs = Inputs(spark, data_dir, settings)
    returns = inputs.factor_returns()
    calendar = inputs.factor_calendar()
    vectors = centered_vectors(returns, calendar, "factor_name", "return")
    norm = finite_or_null(l2_norm("vector"))
    with_norm = vectors.select("*", with_pushdown_barrier([norm.alias("length")]))
    valid = with_norm.filter(
        (col("n_obs") >= settings.min_history) & (col("length") > 0)
    )
    unit_vectors = valid.withColumn(
        "vector", expr("transform(vector, entry -> entry / length)")
    )
    clustered = k_means(unit_vectors, "factor_name", n_clusters, settings.seed)
    numbered = _number_clusters(clustered, F.min("factor_name"), "cluster_id")
    return numbered.select("factor_name", "n_obs", "cluster_id", "distance")


def regime_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, n_states: int = 3
) -> DataFrame:
    """Assign each date a market state by clustering the standardised regime features.

    States are numbered by ascending volatility. They are fitted on the full sample, so they are
    not forecasts.
    """
    z_scores = array(*map(_z_score, regime_feature_names(settings.windows)))
    vol_col = f"factor_volatility_{settings.long_window}m"
    regimes = Inputs(spark, data_dir, settings).regimes()
    vectors = regimes.select("date", vol_col, z_scores.alias("vector"))
    clustered = k_means(vectors, "date", n_states, settings.seed)
    numbered = _number_clusters(
        clustered, struct(avg(vol_col), F.min("date")), "state_id"
    )
    return numbered.select("date", vol_col, "state_id", "distance")


def _z_score(name: str) -> Column:
    """Return a feature's z-score over an entire calendar-bounded table, or 0 if it is constant."""
    varies_sql = f"min({name}) OVER () < max({name}) OVER ()"
    z_score_sql = (
        f"try_divide({name} - avg({name}) OVER (), stddev_pop({name}) OVER ())"
    )
    return expr(f"coalesce(IF({varies_sql}, nanvl({z_score_sql}, NULL), NULL), 0D)")


def _number_clusters(clustered: DataFrame, sort_key: Column, name: str) -> DataFrame:
    """Assign 1-based cluster IDs by ascending aggregate ``sort_key``. Assumes few clusters."""
    cluster_ids = (
        clustered.groupBy("cluster")
        .agg(sort_key.alias("order"))
        .select("cluster", row_number().over(Window.orderBy("order")).alias(name))
    )
    return clustered.join(broadcast(cluster_ids), "cluster")
