-- Each factor's returns by the regime of the previous panel date.
WITH panel_returns AS @factor_panel, steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM panel_returns GROUP BY date
)
SELECT series AS factor_name,
       CASE WHEN factor_mean_return_12m > 0 THEN 'up' ELSE 'down' END AS regime,
       count(*) AS n_obs, avg(r) AS mean_return,
       stddev_samp(r) * sign(max(r) - min(r)) AS volatility,
       avg((r > 0)::INTEGER) AS positive_share
FROM panel_returns JOIN steps USING (date) JOIN @regime_features g ON g.date = previous
GROUP BY ALL
