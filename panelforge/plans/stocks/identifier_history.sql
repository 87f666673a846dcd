-- The runs of each stock's rows with the same code and ticker.
WITH filled AS (
    SELECT stock_id, date,
           last_value(nullif(@trimmed(cusip), '') IGNORE NULLS) OVER w AS cusip,
           last_value(nullif(@trimmed(ticker), '') IGNORE NULLS) OVER w AS ticker
    FROM @clean_stock_panel WINDOW w AS (PARTITION BY stock_id ORDER BY date)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY date)
            - row_number() OVER (PARTITION BY stock_id, cusip, ticker ORDER BY date) AS run
    FROM filled
)
SELECT stock_id, (row_number() OVER w)::INTEGER AS spell_number, cusip, ticker,
       min(date) AS first_date, max(date) AS last_date, lead(min(date)) OVER w AS replaced_on,
       count(*) AS n_rows
FROM runs GROUP BY stock_id, cusip, ticker, run
WINDOW w AS (PARTITION BY stock_id ORDER BY min(date))
