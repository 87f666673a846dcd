-- Per raw column: how many cells are present, numbers and integers, and the type that follows.
-- A row of nulls counts for nothing, and keeps the columns of a table without rows.
WITH cells AS (
    SELECT 'stocks' AS dataset, column_name, cell
    FROM (FROM stock_monthly UNION ALL BY NAME SELECT NULL AS ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (ord)))
    UNION ALL
    SELECT 'fundamentals', column_name, cell
    FROM (FROM firm_reports UNION ALL BY NAME SELECT NULL AS ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (ord)))
    UNION ALL
    SELECT 'factors', column_name, cell
    FROM (FROM factor_monthly UNION ALL BY NAME SELECT NULL AS ord)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (ord)))
), counts AS (
    SELECT dataset, column_name, count(@text(cell)) AS n_present,
           count(@number(cell)) AS n_numbers,
           count(TRY_CAST(regexp_extract(@trimmed(cell), '^[+-]?[0-9]+$') AS BIGINT)) AS n_integers
    FROM cells
    GROUP BY dataset, column_name
)
SELECT dataset, column_name,
       CASE WHEN n_numbers < n_present THEN 'string'
            WHEN n_integers = n_present AND n_integers > 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       n_present, n_numbers, n_integers
FROM counts
