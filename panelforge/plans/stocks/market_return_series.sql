-- The most frequent market return of each month, beside the average stock.
WITH monthly AS @monthly_stock_panel, majority AS (
    SELECT month_end, mkt_return AS chosen FROM monthly WHERE mkt_return IS NOT NULL
    GROUP BY month_end, mkt_return
    QUALIFY row_number() OVER (PARTITION BY month_end ORDER BY count(*) DESC, mkt_return) = 1
)
SELECT month_end, count(*) AS n_stocks, chosen AS mkt_return,
       count(*) FILTER (m.mkt_return <> chosen) AS n_disagree,
       count(*) FILTER (m.mkt_return IS NULL) AS n_missing,
       avg(stock_return) AS mean_stock_return, stddev_samp(stock_return) AS stock_dispersion
FROM monthly m LEFT JOIN majority USING (month_end) GROUP BY month_end, chosen
