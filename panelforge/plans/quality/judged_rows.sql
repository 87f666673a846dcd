-- Every raw row of the three datasets with the reason for dropping it, null if it is kept.
WITH typed AS (
    SELECT 'stocks' AS dataset, ord, stock_id::VARCHAR AS entity, date, stock_return AS r
    FROM @typed_stock_rows
    UNION ALL SELECT 'fundamentals', ord, cusip, date, 0 FROM @typed_report_rows
    UNION ALL SELECT 'factors', ord, factor_name, date, "return" FROM @typed_factor_rows
), faulted AS (
    SELECT *, CASE WHEN entity IS NULL THEN 'no_identifier' WHEN date IS NULL THEN 'no_date'
                   WHEN r IS NULL THEN 'no_return'
                   WHEN dataset = 'stocks' AND r <= -1 THEN 'return_floor' END AS fault
    FROM typed
)
SELECT *, max(ord) FILTER (fault IS NULL) OVER (PARTITION BY dataset, entity, date) AS winner,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN ord < winner THEN 'superseded'
            WHEN dataset = 'stocks' AND count(DISTINCT CASE WHEN fault IS NULL THEN date END)
                 OVER (PARTITION BY dataset, entity) < 24 THEN 'short_history' END AS reason
FROM faulted
