"""Least squares regression from sufficient statistics, aggregated for all groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, posexplode, sort_array

from panelforge.functions.quoting import quoted
from panelforge.operators.sparsity import feature_array

# A feature is collinear if the others leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-12


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute ``n``, the ``mean`` array and ``scatter`` matrix of non-null ``value_cols`` per group.

    The scatter matrix holds sums of products of deviations from the mean. They are accumulated
    around running means, so large offsets lose no precision, and are exactly 0 for a constant
    column. Each matrix row is aggregated as a separate DataFrame row to keep generated code small.
    """
    quoted_cols = [quoted(name) for name in value_cols]
    exploded_df = df.select(
        *group_cols,
        *quoted_cols,
        posexplode(feature_array(value_cols)).alias("_i", "_x"),
    )
    matrix_row_sql = f"""struct(
        _i, count(*) AS n, IF(min(_x) = max(_x), min(_x), avg(_x)) AS mean,
        min(_x) < max(_x) AS varies,
        array({", ".join(f"covar_pop(_x, {name})" for name in quoted_cols)}) AS covariances)"""
    matrix_rows_df = exploded_df.groupBy(*group_cols, "_i").agg(
        expr(matrix_row_sql).alias("line")
    )
    matrices_df = matrix_rows_df.groupBy(*group_cols).agg(
        sort_array(collect_list("line")).alias("lines")
    )
    scatter_sql = """transform(lines, line -> transform(line.covariances, (covariance, j) ->
        IF(line.varies AND lines[j].varies, covariance * line.n, 0D)))"""
    return matrices_df.selectExpr(
        *group_cols, "lines[0].n AS n", "lines.mean", f"{scatter_sql} AS scatter"
    )


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str], target_col: str
) -> DataFrame:
    """Regress ``target_col`` on ``features`` within each group.

    Returns ``n``, ``intercept``, ``slopes`` and ``r_squared``. All but ``n`` are null if the
    coefficients are not unique, and ``r_squared`` is also null if the target is constant. Groups
    of any size are reduced to their moments before the shuffle.
    """
    k = len(features)
    # Gauss-Jordan elimination on the features leaves the slopes and residual in the last column.
    elimination_sql = f"""aggregate(sequence(0, {k - 1}), scatter, (m, p) ->
        CASE WHEN m[p][p] > {COLLINEARITY_TOLERANCE} * scatter[p][p] THEN
            transform(m, (line, i) -> transform(line, (cell, j) ->
                IF(i = p, cell / m[p][p], cell - line[p] * m[p][j] / m[p][p])))
        END, m -> transform(m, line -> line[{k}]))"""
    solved_df = compute_moments(df, group_cols, [*features, target_col]).withColumn(
        "solution", expr(elimination_sql)
    )
    slopes_dot_means_sql = " + ".join(f"solution[{i}] * mean[{i}]" for i in range(k))
    return solved_df.selectExpr(
        *map(quoted, group_cols),
        "n",
        f"mean[{k}] - ({slopes_dot_means_sql}) AS intercept",
        f"slice(solution, 1, {k}) AS slopes",
        f"1 - try_divide(solution[{k}], scatter[{k}][{k}]) AS r_squared",
    )
