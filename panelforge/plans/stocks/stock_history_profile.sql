-- Each stock's length of history and its gaps.
WITH gaps AS (
    SELECT stock_id, date,
           date_diff('month', date, lead(date) OVER (PARTITION BY stock_id ORDER BY date)) - 1
               AS gap
    FROM @unique_stock_rows
)
SELECT stock_id, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT last_day(date)) AS n_months, count(*) FILTER (gap > 0) AS n_gaps,
       date_diff('month', first_date, last_date) + 1 - n_months AS n_missing_months,
       greatest(max(gap), 0) AS longest_gap, n_obs >= 24 AS kept
FROM gaps GROUP BY stock_id
