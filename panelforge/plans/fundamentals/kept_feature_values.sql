-- One row per clean report and kept feature.
SELECT cusip, date, feature, x
FROM @clean_fundamentals
UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (cusip, date, ticker, company_name, gvkey)))
WHERE feature IN (SELECT feature FROM @fundamentals_missing_share WHERE kept)
