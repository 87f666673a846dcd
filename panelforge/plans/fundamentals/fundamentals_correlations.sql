-- The correlation of every two kept features over the reports that have both.
WITH cells AS @kept_feature_values
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (cusip, date) WHERE a.feature < b.feature GROUP BY ALL
