-- The fundamentals rebuilt from the main file and the feed's distinct rows, which rank later.
WITH combined AS (
    SELECT * REPLACE ([0, ord] AS ord) FROM firm_reports
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) REPLACE ([1, ord] AS ord) FROM firm_updates
)
SELECT * FROM (WITH firm_reports AS (SELECT * FROM combined) SELECT * FROM @clean_fundamentals)
