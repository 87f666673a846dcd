-- Every typed stock row comes back from the saved table unchanged.
SELECT * FROM @typed_stock_rows
