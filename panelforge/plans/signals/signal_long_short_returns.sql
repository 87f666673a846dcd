-- The next return of each signal's top and bottom fifth, per month.
SELECT signal_name, month_end, len(sorted) AS n_stocks, n_stocks // 5 AS leg_size,
       list_avg(sorted[-leg_size:]) AS long_return, list_avg(sorted[:leg_size]) AS short_return,
       long_return - short_return AS spread
FROM (SELECT signal_name, month_end, list(next_return ORDER BY x, stock_id) AS sorted
      FROM @signal_values GROUP BY ALL)
WHERE len(sorted) >= 5
