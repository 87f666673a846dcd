-- Each signal's monthly rank correlations and long-short spreads, averaged over time.
WITH monthly AS (
    SELECT signal_name, 'rank_correlation' AS measure, rank_correlation AS x
    FROM @signal_rank_correlation
    UNION ALL
    SELECT signal_name, 'spread', spread FROM @signal_long_short_returns
)
SELECT signal_name, measure, count(x) AS n_months, avg(x) AS mean_value,
       stddev_samp(x) * sign(max(x) - min(x)) AS std_value,
       mean_value / nullif(std_value, 0) * sqrt(n_months) AS t_statistic,
       avg((x > 0)::INTEGER) AS positive_share
FROM monthly GROUP BY signal_name, measure
