-- Every kept feature by year.
SELECT year(date)::INTEGER AS data_year, feature, count(*) AS n_reports, count(x) AS n_values,
       count(DISTINCT cusip) FILTER (x IS NOT NULL) AS n_firms, avg(x) AS mean_value,
       stddev_samp(x) * sign(max(x) - min(x)) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM @kept_feature_values GROUP BY ALL
