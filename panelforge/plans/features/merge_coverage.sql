-- By year, how many stock rows find a regime and a report.
WITH merged AS (
    SELECT stock_id, date, regime_date, report_date
    FROM @attach_regime_features JOIN @attach_fundamentals USING (stock_id, date)
)
SELECT year(date)::INTEGER AS data_year, count(*) AS n_rows, count(DISTINCT stock_id) AS n_stocks,
       count(regime_date) AS n_with_regime, count(report_date) AS n_with_report,
       count(regime_date - report_date) AS n_with_both,
       n_stocks - count(DISTINCT stock_id) FILTER (report_date IS NOT NULL) AS n_unmatched_stocks,
       avg(date - report_date) AS mean_age_days, max(date - report_date)::INTEGER AS max_age_days
FROM merged GROUP BY year(date)
