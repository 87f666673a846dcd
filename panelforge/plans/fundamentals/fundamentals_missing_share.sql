-- Each feature's missing share among valid reports, repeats included.
WITH counts AS (
    SELECT count(*) AS n_valid,
           count(COLUMNS(* EXCLUDE (ord, cusip, date, ticker, company_name, gvkey)))
    FROM @valid_report_rows
)
SELECT feature, n_valid, n_valid - n AS n_missing, n_missing / nullif(n_valid, 0) AS missing_share,
       n_valid > 0 AND 5 * n >= n_valid AS kept
FROM counts UNPIVOT (n FOR feature IN (* EXCLUDE (n_valid)))
