-- Each factor over its whole history.
WITH levels AS (
    SELECT *, sum(r) OVER (PARTITION BY series ORDER BY date) AS level FROM @factor_panel
), falls AS (
    SELECT *, greatest(max(level) OVER (PARTITION BY series ORDER BY date), 0) - level AS fall
    FROM levels
)
SELECT series AS factor_name, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date,
       avg(r) AS mean_return, stddev_samp(r) * sign(max(r) - min(r)) AS volatility,
       mean_return / nullif(volatility, 0) AS sharpe, avg((r > 0)::INTEGER) AS positive_share,
       max(fall) AS max_drawdown
FROM falls GROUP BY series
