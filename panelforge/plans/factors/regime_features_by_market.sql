-- The regime features of each market and weighting.
WITH factor_monthly AS (SELECT * FROM factor_markets), panel_returns AS (
    SELECT [market, weighting] AS panel, factor_name AS series, date, arg_max("return", ord) AS r
    FROM @valid_factor_rows WHERE market IS NOT NULL AND weighting IS NOT NULL GROUP BY ALL
)
SELECT panel[1] AS market, panel[2] AS weighting, * EXCLUDE (panel) FROM @regime_features
