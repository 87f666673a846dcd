-- The regime features rebuilt from the main file and the feed, whose rows rank later.
WITH combined AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM factor_monthly
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM factor_updates
)
SELECT *
FROM (WITH factor_monthly AS (SELECT * FROM combined) SELECT * FROM @factor_regime_features)
