-- The regime features of panel_returns on every date. A residue of rounding is not a positive mean.
SELECT panel, date,
       avg(mean_3m) AS factor_mean_return_3m, avg(mean_12m) AS factor_mean_return_12m,
       avg(volatility_12m) AS factor_volatility_12m, avg(sharpe_12m) AS factor_sharpe_12m,
       stddev_samp(r) AS return_dispersion,
       CASE WHEN count(stddev_samp(r)) OVER w = 12 THEN avg(stddev_samp(r)) OVER w END
           AS return_dispersion_12m,
       count(*) FILTER (mean_3m > 1e-12) AS number_positive_factors_3m,
       count(*) FILTER (mean_12m > 1e-12) AS number_positive_factors_12m
FROM @rolling_grid
GROUP BY panel, date
WINDOW w AS (PARTITION BY panel ORDER BY date ROWS 11 PRECEDING)
