-- The regime statistics for five window lengths.
WITH grid AS @factor_return_grid, windows AS (
    SELECT date, unnest([3, 6, 12, 24, 60]) AS window_length, recent
    FROM (SELECT date, list("return") OVER w AS recent FROM grid
          WINDOW w AS (PARTITION BY factor_name ORDER BY date ROWS 59 PRECEDING))
), full_windows AS (
    SELECT date, window_length, list_avg(recent[-window_length:]) AS m,
           list_stddev_samp(recent[-window_length:]) AS s
    FROM windows WHERE list_count(recent[-window_length:]) = window_length
), dispersions AS (
    SELECT date, list(stddev_samp("return")) OVER (ORDER BY date ROWS 59 PRECEDING) AS recent
    FROM grid GROUP BY date
)
SELECT window_length, date, count(*) AS n_factors, avg(m) AS mean_return, avg(s) AS volatility,
       avg(m / nullif(s, 0)) AS sharpe,
       any_value(CASE WHEN list_count(recent[-window_length:]) = window_length
                      THEN list_avg(recent[-window_length:]) END) AS mean_dispersion,
       count(*) FILTER (m > 0) AS n_positive
FROM full_windows JOIN dispersions USING (date)
GROUP BY window_length, date
