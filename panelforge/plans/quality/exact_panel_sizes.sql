-- The true counts that the quick summary estimates.
SELECT dataset, coalesce(data_year, 'all') AS span, count(*) AS n_rows, min(date) AS first_date,
       max(date) AS last_date, count(DISTINCT entity) AS n_entities,
       count(DISTINCT (entity, date)) AS n_keys
FROM (SELECT *, strftime(date, '%Y') AS data_year FROM @judged_rows WHERE fault IS NULL)
GROUP BY dataset, ROLLUP (data_year)
