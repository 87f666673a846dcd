-- Each stock's trailing statistics over calendar months.
WITH windows AS (
    SELECT stock_id, month_end,
           list(stock_return) OVER (PARTITION BY stock_id ORDER BY m RANGE 2 PRECEDING) AS r3,
           list(stock_return) OVER (PARTITION BY stock_id ORDER BY m RANGE 11 PRECEDING) AS r12
    FROM (SELECT *, year(date) * 12 + month(date) AS m FROM @monthly_stock_panel)
), exact AS (
    SELECT stock_id, month_end,
           CASE WHEN len(r3) = 3 THEN list_avg(r3) END AS mean_3m,
           CASE WHEN len(r12) = 12 THEN list_avg(r12) END AS mean_12m,
           CASE WHEN len(r12) = 12 THEN list_product([1 + r FOR r IN r12]) - 1 END
               AS compound_return_12m,
           CASE WHEN len(r12) = 12 THEN list_stddev_samp(r12) END AS volatility_12m,
           mean_12m / nullif(volatility_12m, 0) AS sharpe_12m
    FROM windows
)
SELECT stock_id, month_end,
       CASE WHEN abs(COLUMNS('_\d+m$')) <= 1e-12 THEN 0 ELSE COLUMNS('_\d+m$') END
FROM exact
