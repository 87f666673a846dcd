-- Each firm's most recent report in the feed.
WITH firm_reports AS (SELECT DISTINCT * FROM firm_updates)
SELECT cusip, date, ord, ticker, company_name, gvkey, atq, ltq, ceqq, saleq, niq,
       count(*) OVER (PARTITION BY cusip, date) AS n_versions
FROM @valid_report_rows
QUALIFY row_number() OVER (PARTITION BY cusip ORDER BY date DESC, ord DESC) = 1
