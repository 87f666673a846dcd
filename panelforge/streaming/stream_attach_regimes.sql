-- The stock feed's distinct valid rows with the newest regime for their month.
WITH stock_monthly AS (SELECT DISTINCT * FROM stock_updates),
     regimes AS (SELECT * RENAME (date AS regime_date) FROM @factor_regime_features)
SELECT ord, stock_id, date, stock_return, regimes.*
FROM @valid_stock_rows ASOF LEFT JOIN regimes ON last_day(date) >= regime_date
