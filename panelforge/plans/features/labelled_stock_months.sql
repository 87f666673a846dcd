-- The investable stock months whose outcome is known.
SELECT stock_id, month_end, month_end >= '2000-01-31' AS is_test, next_return, beats_market
FROM @monthly_stock_panel JOIN @next_month_targets USING (stock_id, month_end)
WHERE date BETWEEN '1970-01-01' AND '2024-12-31' AND price >= 5 AND beats_market IS NOT NULL
