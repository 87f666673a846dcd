-- The cross-section of factors on every panel date.
WITH panel_returns AS @factor_panel
SELECT date, count(r) AS n_factors, count(*) FILTER (r > 0) AS n_positive, avg(r) AS mean_return,
       return_dispersion, return_dispersion_12m, count(mean_3m) AS n_full_3m,
       count(mean_12m) AS n_full_12m, date IN (SELECT date FROM @regime_features) AS has_regime
FROM @rolling_grid JOIN @regimes_on_all_dates USING (date)
GROUP BY date, return_dispersion, return_dispersion_12m
