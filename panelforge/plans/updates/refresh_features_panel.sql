-- The feature panel rebuilt from the main files and the feeds, whose rows rank later.
WITH stocks AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM stock_monthly
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM stock_updates
), reports AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM firm_reports
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM firm_updates
), factors AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM factor_monthly
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM factor_updates
)
SELECT * FROM (
    WITH stock_monthly AS (SELECT * FROM stocks), firm_reports AS (SELECT * FROM reports),
         factor_monthly AS (SELECT * FROM factors)
    SELECT * FROM @features_panel
)
