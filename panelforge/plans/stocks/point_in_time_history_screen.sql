-- Each stock's rows from its 24th on.
SELECT *, min(date) OVER (PARTITION BY stock_id) AS eligible_since
FROM (SELECT stock_id, date, stock_return, price,
             row_number() OVER (PARTITION BY stock_id ORDER BY date) AS n_so_far
      FROM @unique_stock_rows)
WHERE n_so_far >= 24
