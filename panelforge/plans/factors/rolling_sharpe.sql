-- Each factor's trailing Sharpe ratio.
SELECT factor_name, date, sharpe_12m FROM @factor_rolling_stats
