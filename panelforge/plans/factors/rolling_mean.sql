-- Each factor's trailing means.
SELECT factor_name, date, mean_3m, mean_12m FROM @factor_rolling_stats
