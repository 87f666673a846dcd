-- Every pair of a panel date and a factor.
WITH panel_returns AS @factor_panel
SELECT date, series AS factor_name, (dense_rank() OVER (ORDER BY date))::INTEGER AS date_number,
       r AS "return"
FROM @rolling_grid
