-- Rows, entities, date range and features of the three clean tables.
SELECT 'stocks' AS dataset, count(*) AS n_rows, count(DISTINCT stock_id) AS n_entities,
       min(date) AS first_date, max(date) AS last_date, NULL::INTEGER AS n_features
FROM @clean_stock_panel
UNION ALL
SELECT 'fundamentals', count(*), count(DISTINCT cusip), min(date), max(date),
       (SELECT count(*)::INTEGER FROM @fundamentals_missing_share WHERE kept)
FROM @clean_fundamentals
UNION ALL
SELECT 'factors', count(*), NULL, min(date), max(date), 8 FROM @factor_regime_features
