-- The stock rows with an id, a date and a possible return, repeats included.
SELECT * FROM @typed_stock_rows
WHERE stock_id IS NOT NULL AND date IS NOT NULL AND stock_return > -1
