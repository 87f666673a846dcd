-- The last valid row of each stock and date.
SELECT * FROM @valid_stock_rows
QUALIFY row_number() OVER (PARTITION BY stock_id, date ORDER BY ord DESC) = 1
