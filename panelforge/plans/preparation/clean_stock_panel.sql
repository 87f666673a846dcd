-- One valid row per stock and date, for stocks with at least 24 of them.
SELECT * EXCLUDE (ord) FROM @unique_stock_rows QUALIFY count(*) OVER (PARTITION BY stock_id) >= 24
