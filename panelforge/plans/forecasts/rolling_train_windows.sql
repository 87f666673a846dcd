-- The 120 months before every test month.
WITH labelled AS @labelled_stock_months, tests AS (
    SELECT month_end, last_day(month_end - INTERVAL 120 MONTH) AS train_start,
           last_day(month_end - INTERVAL 1 MONTH) AS train_end, count(*) AS n_test
    FROM labelled WHERE is_test GROUP BY month_end
)
SELECT t.*, count(stock_id) AS n_train, count(DISTINCT stock_id) AS n_train_stocks,
       count(DISTINCT l.month_end) AS n_train_months, avg(beats_market) AS positive_share
FROM tests t LEFT JOIN labelled l ON l.month_end BETWEEN train_start AND train_end
GROUP BY ALL
