-- Spearman's correlation of each signal with the next return, per month.
WITH ranked AS (
    SELECT signal_name, month_end,
           rank() OVER (PARTITION BY signal_name, month_end ORDER BY x)
               + (count(*) OVER (PARTITION BY signal_name, month_end, x) - 1) / 2 AS a,
           rank() OVER (PARTITION BY signal_name, month_end ORDER BY next_return)
               + (count(*) OVER (PARTITION BY signal_name, month_end, next_return) - 1) / 2 AS b
    FROM @signal_values
)
SELECT signal_name, month_end, count(*) AS n_stocks,
       CASE WHEN min(a) = max(a) OR min(b) = max(b) THEN NULL
            WHEN abs(corr(a, b)) <= 1e-12 THEN 0 ELSE corr(a, b) END AS rank_correlation
FROM ranked GROUP BY ALL HAVING count(*) >= 5
