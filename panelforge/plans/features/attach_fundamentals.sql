-- Every stock row with the latest report at least three calendar months before it.
SELECT stock_id, s.date, stock_return, f.cusip AS report_cusip, f.date AS report_date, gvkey,
       atq, ltq, ceqq, saleq, niq
FROM (SELECT *, coalesce(nullif(@trimmed(hdr_cusip), ''), @trimmed(cusip)) AS code
      FROM @clean_stock_panel) s
LEFT JOIN @clean_fundamentals f
    ON left(f.cusip, 8) = code AND date_trunc('month', f.date) + INTERVAL 3 MONTH <= s.date
QUALIFY row_number() OVER (PARTITION BY stock_id, s.date ORDER BY f.date DESC, f.cusip DESC) = 1
