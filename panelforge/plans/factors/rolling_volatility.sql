-- Each factor's trailing volatility.
SELECT factor_name, date, volatility_12m FROM @factor_rolling_stats
