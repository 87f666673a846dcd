-- Each month's regression of the next return on three signals, by Cramer's rule.
WITH complete AS (
    SELECT month_end, stock_return AS a, compound_return_12m AS b, profitability AS c,
           next_return AS y
    FROM @model_dataset WHERE compound_return_12m IS NOT NULL AND profitability IS NOT NULL
), sums AS (
    SELECT month_end, count(*) AS n_stocks, avg(a) AS ma, avg(b) AS mb, avg(c) AS mc, avg(y) AS my,
           var_pop(a) AS aa, var_pop(b) AS bb, var_pop(c) AS cc, var_pop(y) AS yy,
           covar_pop(a, b) AS ab, covar_pop(a, c) AS ac, covar_pop(b, c) AS bc,
           covar_pop(a, y) AS ay, covar_pop(b, y) AS yb, covar_pop(c, y) AS cy,
           min(a) < max(a) AND min(b) < max(b) AND min(c) < max(c) AS inputs_vary,
           min(y) < max(y) AS target_varies
    FROM complete GROUP BY month_end HAVING count(*) >= 6
), solved AS (
    SELECT *, aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) AS det,
           CASE WHEN inputs_vary AND det > 1e-12 * aa * bb * cc THEN det END AS d,
           (ay * (bb * cc - bc * bc) - ab * (yb * cc - bc * cy) + ac * (yb * bc - bb * cy)) / d
               AS sa,
           (aa * (yb * cc - bc * cy) - ay * (ab * cc - bc * ac) + ac * (ab * cy - yb * ac)) / d
               AS sb,
           (aa * (bb * cy - yb * bc) - ab * (ab * cy - yb * ac) + ay * (ab * bc - bb * ac)) / d
               AS sc
    FROM sums
)
SELECT month_end, n_stocks, my - sa * ma - sb * mb - sc * mc AS intercept, sa AS slope_stock_return,
       sb AS slope_compound_return_12m, sc AS slope_profitability,
       CASE WHEN target_varies THEN (sa * ay + sb * yb + sc * cy) / yy END AS r_squared
FROM solved
