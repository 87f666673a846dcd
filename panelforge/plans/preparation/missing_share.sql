-- How often each optional stock and factor column is missing in valid rows.
WITH stocks AS (
    SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE (ord, stock_id, date, stock_return)))
    FROM @valid_stock_rows
), factors AS (
    SELECT count(*) AS n_rows, count(v.market) AS market, count(@text(freq)) AS freq,
           count(v.weighting) AS weighting, count(@text(direction)) AS direction,
           count(v.n_stocks) AS n_stocks, count(@text(n_stocks_min)) AS n_stocks_min
    FROM @valid_factor_rows v JOIN factor_monthly USING (ord)
)
SELECT dataset, feature, n_rows, n_rows - n AS n_missing,
       n_missing / nullif(n_rows, 0) AS missing_share
FROM (SELECT 'stocks' AS dataset, * FROM stocks UNPIVOT (n FOR feature IN (* EXCLUDE (n_rows)))
      UNION ALL
      SELECT 'factors', * FROM factors UNPIVOT (n FOR feature IN (* EXCLUDE (n_rows))))
