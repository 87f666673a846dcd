-- The regime features of each two-digit industry.
WITH panel_returns AS (
    SELECT left(@trimmed(siccd), 2) AS panel, stock_id AS series, month_end AS date,
           stock_return AS r
    FROM @monthly_stock_panel WHERE regexp_full_match(@trimmed(siccd), '[0-9]{4}')
)
SELECT * RENAME (panel AS industry, date AS month_end) FROM @regime_features
