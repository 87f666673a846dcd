-- Each report's date text and the day that it is read as.
SELECT ord, data_date AS date_text, @day_first_date(data_date) AS date FROM firm_reports
