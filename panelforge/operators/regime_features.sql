-- The regime features of panel_returns on the dates that have them all.
SELECT * FROM @regimes_on_all_dates WHERE COLUMNS(*) IS NOT NULL
