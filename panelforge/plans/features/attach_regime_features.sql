-- Every stock row with the latest regime row of its month.
WITH regimes AS (
    SELECT * RENAME (date AS regime_date) FROM @factor_regime_features
    QUALIFY date = max(date) OVER (PARTITION BY last_day(date))
)
SELECT stock_id, date, stock_return, regimes.*
FROM @clean_stock_panel LEFT JOIN regimes ON last_day(date) = last_day(regime_date)
