-- The clean rows in the sample period with a price of at least 5.
SELECT stock_id, date, stock_return, price, @number(mthcap) AS market_cap
FROM @clean_stock_panel WHERE date BETWEEN '1970-01-01' AND '2024-12-31' AND price >= 5
