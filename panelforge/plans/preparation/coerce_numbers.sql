-- The numbers that are read from each raw stock row.
SELECT ord, stock_id, stock_return, mkt_return, price FROM @typed_stock_rows
