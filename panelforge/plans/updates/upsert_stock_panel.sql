-- The stock panel rebuilt from the main file and the feed, whose rows rank later.
WITH combined AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM stock_monthly
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM stock_updates
)
SELECT * FROM (WITH stock_monthly AS (SELECT * FROM combined) SELECT * FROM @clean_stock_panel)
