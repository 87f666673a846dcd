-- Row counts by dataset, year and stage of cleaning.
SELECT dataset, coalesce(year(date), -1)::INTEGER AS data_year, count(*) AS n_raw,
       count(*) FILTER (fault IS NULL OR fault = 'return_floor') AS n_complete,
       count(*) FILTER (fault IS NULL) AS n_valid,
       count(*) FILTER (ord = winner) AS n_unique,
       count(*) FILTER (reason IS NULL) AS n_kept
FROM @judged_rows GROUP BY ALL
