-- The clean factor returns as a single panel.
SELECT 1 AS panel, factor_name AS series, date, "return" AS r FROM @clean_factor_returns
