-- The last valid downloaded line of each factor and date.
WITH factor_monthly AS (
    SELECT {file_id: file_id, line: ord} AS ord, '' AS market, '' AS weighting,
           cells['factor_name'] AS factor, cells['date'] AS mthcaldt, cells['return'] AS ret,
           cells['n_stocks'] AS n_stocks
    FROM @extract_cells WHERE dataset = 'factors'
)
SELECT factor_name, date, "return", n_stocks, v.ord.file_id AS file_id, v.ord.line AS ord
FROM @valid_factor_rows v
QUALIFY row_number() OVER (PARTITION BY factor_name, date ORDER BY v.ord DESC) = 1
