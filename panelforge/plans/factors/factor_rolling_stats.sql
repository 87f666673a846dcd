-- Each factor's trailing means, volatility and Sharpe ratio.
WITH panel_returns AS @factor_panel
SELECT series AS factor_name, date, r AS "return", mean_3m, mean_12m, volatility_12m, sharpe_12m
FROM @rolling_grid WHERE r IS NOT NULL
