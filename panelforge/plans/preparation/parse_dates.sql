-- Each stock row's date text and the day that it is read as.
SELECT ord, mthcaldt AS date_text, @month_first_date(mthcaldt) AS date FROM stock_monthly
