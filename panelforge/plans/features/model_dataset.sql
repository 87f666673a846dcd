-- The labelled stock months with their features.
SELECT stock_id, month_end, is_test, f.* EXCLUDE (stock_id, month_end, price), next_return,
       beats_market
FROM @labelled_stock_months JOIN @features_panel f USING (stock_id, month_end)
