-- The thirteen features of every stock and month.
SELECT stock_id, month_end, price, m.stock_return, compound_return_12m, volatility_12m,
       CASE WHEN atq > 0 THEN niq / atq END AS profitability,
       CASE WHEN atq > 0 THEN ltq / atq END AS leverage,
       g.* EXCLUDE (stock_id, date, stock_return, regime_date)
FROM @monthly_stock_panel m
JOIN @stock_rolling_features USING (stock_id, month_end)
JOIN @attach_fundamentals USING (stock_id, date)
JOIN @attach_regime_features g USING (stock_id, date)
