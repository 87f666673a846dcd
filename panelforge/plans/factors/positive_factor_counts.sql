-- The numbers of factors with a positive trailing mean on every panel date.
WITH panel_returns AS @factor_panel
SELECT date, number_positive_factors_3m, number_positive_factors_12m FROM @regimes_on_all_dates
