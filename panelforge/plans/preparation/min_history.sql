-- The rows that pass the history rule, with their stock's count.
SELECT stock_id, date, stock_return, count(*) OVER (PARTITION BY stock_id) AS n_obs
FROM @clean_stock_panel
