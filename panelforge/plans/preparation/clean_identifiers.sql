-- The identifiers of the reports with a usable code.
SELECT ord, cusip, ticker, company_name, gvkey FROM @typed_report_rows WHERE cusip IS NOT NULL
