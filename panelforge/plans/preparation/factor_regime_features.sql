-- The eight regime features per date.
WITH panel_returns AS @factor_panel
SELECT * EXCLUDE (panel) FROM @regime_features
