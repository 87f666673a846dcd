-- Every candidate feature of the valid reports as a number.
SELECT * EXCLUDE (ticker, company_name, gvkey) FROM @valid_report_rows
