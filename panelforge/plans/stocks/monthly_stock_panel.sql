-- Each stock's latest clean row per calendar month.
SELECT stock_id, last_day(date) AS month_end, date,
       count(*) OVER (PARTITION BY stock_id, last_day(date)) AS n_dates,
       stock_return, mkt_return, price, @number(mthcap) AS market_cap, firm_id, siccd
FROM @clean_stock_panel
QUALIFY date = max(date) OVER (PARTITION BY stock_id, last_day(date))
