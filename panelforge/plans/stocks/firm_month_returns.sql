-- A company's securities combined per month.
WITH monthly AS (SELECT *, @trimmed(firm_id) AS firm FROM @monthly_stock_panel)
SELECT a.firm AS firm_id, a.month_end, count(*) AS n_stocks, count(b.market_cap) AS n_weighted,
       sum(a.market_cap) FILTER (a.market_cap > 0) AS total_market_cap,
       avg(a.stock_return) AS equal_return,
       sum(a.stock_return * b.market_cap) / sum(b.market_cap) AS weighted_return
FROM monthly a
LEFT JOIN (SELECT * FROM monthly WHERE market_cap > 0) b
    ON b.stock_id = a.stock_id AND a.month_end = last_day(b.month_end + 1)
WHERE a.firm <> '' GROUP BY a.firm, a.month_end
