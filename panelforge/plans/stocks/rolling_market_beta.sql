-- The line of stock on market return over the trailing 60 calendar months.
SELECT stock_id, month_end, count(mkt_return) OVER w AS n_obs,
       CASE WHEN n_obs >= 24 AND min(mkt_return) OVER w < max(mkt_return) OVER w
            THEN regr_slope(stock_return, mkt_return) OVER w END AS beta,
       CASE WHEN beta IS NOT NULL THEN regr_intercept(stock_return, mkt_return) OVER w END AS alpha
FROM @monthly_stock_panel
WINDOW w AS (PARTITION BY stock_id ORDER BY year(date) * 12 + month(date) RANGE 59 PRECEDING)
