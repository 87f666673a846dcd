-- The raw rows that cleaning drops, with the reason.
SELECT dataset, ord, reason, CASE WHEN reason = 'superseded' THEN winner END AS winner_ord
FROM @judged_rows WHERE reason IS NOT NULL
