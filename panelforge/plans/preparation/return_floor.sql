-- The complete stock rows with a return above -100%.
SELECT ord, stock_id, date, stock_return FROM @valid_stock_rows
