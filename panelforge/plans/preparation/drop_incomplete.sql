-- The stock rows with an id, a date and a return.
SELECT ord, stock_id, date, stock_return FROM @typed_stock_rows
WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return IS NOT NULL
