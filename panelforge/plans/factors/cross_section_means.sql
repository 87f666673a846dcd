-- The four averages across factors on every panel date.
WITH panel_returns AS @factor_panel
SELECT date, factor_mean_return_3m, factor_mean_return_12m, factor_volatility_12m, factor_sharpe_12m
FROM @regimes_on_all_dates
