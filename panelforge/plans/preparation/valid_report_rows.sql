-- The reports with a usable code and a date, repeats included.
SELECT * FROM @typed_report_rows WHERE cusip IS NOT NULL AND date IS NOT NULL
