-- The saved tables are summarised just as the dry run predicts.
SELECT * FROM @panel_summary
