-- The stock feed's distinct rows per UTC day of arrival.
WITH stock_monthly AS (SELECT DISTINCT * FROM stock_updates), arrivals AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, date
    FROM stock_monthly LEFT JOIN @valid_stock_rows USING (ord)
)
SELECT received_day, count(*) AS n_rows, count(*) - count(date) AS n_invalid,
       count(*) FILTER (date < date_trunc('month', received_day) - INTERVAL 1 MONTH) AS n_backdated,
       min(date) AS oldest_date, max(date) AS newest_date
FROM arrivals GROUP BY received_day
