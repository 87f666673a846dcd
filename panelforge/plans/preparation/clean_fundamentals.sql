-- The last valid report of each firm and date; features missing in over 80% are all null.
SELECT cusip, date, ticker, company_name, gvkey,
       CASE WHEN 5 * count(COLUMNS(* EXCLUDE (ord, cusip, date, ticker, company_name, gvkey)))
                 OVER () >= count(*) OVER ()
            THEN COLUMNS(* EXCLUDE (ord, cusip, date, ticker, company_name, gvkey)) END
FROM @valid_report_rows
QUALIFY row_number() OVER (PARTITION BY cusip, date ORDER BY ord DESC) = 1
