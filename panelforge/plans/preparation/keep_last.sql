-- The raw row that wins for each stock and date.
SELECT ord, stock_id, date, stock_return FROM @unique_stock_rows
