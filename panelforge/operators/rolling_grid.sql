-- Rolling statistics of panel_returns(panel, series, date, r) on the full grid of dates and series.
SELECT panel, series, date, r,
       CASE WHEN count(r) OVER w3 = 3 THEN avg(r) OVER w3 END AS mean_3m,
       CASE WHEN count(r) OVER w12 = 12 THEN avg(r) OVER w12 END AS mean_12m,
       CASE WHEN count(r) OVER w12 < 12 THEN NULL
            WHEN min(r) OVER w12 = max(r) OVER w12 THEN 0
            ELSE stddev_samp(r) OVER w12 END AS volatility_12m,
       mean_12m / nullif(volatility_12m, 0) AS sharpe_12m
FROM (SELECT DISTINCT panel, date FROM panel_returns)
JOIN (SELECT DISTINCT panel, series FROM panel_returns) USING (panel)
LEFT JOIN panel_returns USING (panel, date, series)
WINDOW w3 AS (PARTITION BY panel, series ORDER BY date ROWS 2 PRECEDING),
       w12 AS (PARTITION BY panel, series ORDER BY date ROWS 11 PRECEDING)
