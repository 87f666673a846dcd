-- Per number or date column, the ten most common texts that cannot be read.
WITH cells AS (
    SELECT 'stocks' AS dataset, column_name, cell_text FROM stock_monthly
    UNPIVOT (cell_text FOR column_name IN (permno, mthcaldt, mthret, sprtrn, mthprc))
    UNION ALL
    SELECT 'fundamentals', column_name, cell_text FROM firm_reports
    UNPIVOT (cell_text FOR column_name IN (* EXCLUDE (ord, gvkey, tic, cusip, conm)))
    UNION ALL
    SELECT 'factors', column_name, cell_text FROM factor_monthly
    UNPIVOT (cell_text FOR column_name IN (mthcaldt, ret, n_stocks))
)
SELECT dataset, column_name,
       (row_number() OVER (w ORDER BY count(*) DESC, cell_text))::INTEGER AS place,
       cell_text, count(*) AS n_cells,
       (sum(count(*)) OVER w)::BIGINT AS n_unparsed
FROM cells
WHERE @text(cell_text) IS NOT NULL
  AND CASE column_name WHEN 'mthcaldt' THEN @month_first_date(cell_text) IS NULL
                       WHEN 'data_date' THEN @day_first_date(cell_text) IS NULL
                       WHEN 'permno' THEN TRY_CAST(trunc(@number(cell_text)) AS BIGINT) IS NULL
                       ELSE @number(cell_text) IS NULL END
GROUP BY dataset, column_name, cell_text
WINDOW w AS (PARTITION BY dataset, column_name)
QUALIFY place <= 10
