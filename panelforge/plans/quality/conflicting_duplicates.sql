-- Keys whose valid rows disagree on the return.
SELECT dataset, entity, date, count(*) AS n_rows, count(DISTINCT r) AS n_returns,
       min(r) AS min_return, max(r) AS max_return, arg_min(r, ord) AS first_return,
       arg_max(r, ord) AS kept_return, max(ord) AS kept_ord
FROM @judged_rows WHERE fault IS NULL GROUP BY ALL HAVING count(DISTINCT r) > 1
