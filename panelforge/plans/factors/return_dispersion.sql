-- The dispersion of factor returns on every panel date, and its trailing mean.
WITH panel_returns AS @factor_panel
SELECT date, return_dispersion, return_dispersion_12m FROM @regimes_on_all_dates
