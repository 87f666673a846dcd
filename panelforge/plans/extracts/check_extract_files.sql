-- How each download's header resolves, and how many of its lines are malformed.
WITH required(dataset, needed) AS (VALUES
    ('stocks', ['date', 'stock_id', 'stock_return']),
    ('fundamentals', ['cusip', 'date']),
    ('factors', ['date', 'factor_name', 'return'])
), resolved AS @extract_columns, records AS @extract_records, layouts AS (
    SELECT file_id, dataset, needed,
           coalesce((SELECT list(name ORDER BY place) FROM resolved r
                     WHERE r.file_id = f.file_id), []) AS names
    FROM extract_files f JOIN required USING (dataset)
), collisions AS (
    SELECT file_id, lower(name) AS name FROM resolved GROUP BY ALL HAVING count(*) > 1
)
SELECT file_id, dataset, len(names)::INTEGER AS n_columns,
       coalesce(array_to_string(names, '|'), '') AS resolved_columns,
       coalesce(array_to_string(
           list_filter(needed, lambda n: NOT list_contains(names, n)), '|'), '') AS missing_columns,
       coalesce(colliding, '') AS colliding_columns,
       list_has_all(names, needed) AND colliding IS NULL AS usable,
       (SELECT count(*) FROM records r WHERE r.file_id = l.file_id) AS n_lines,
       (SELECT count(*) FROM records r
        WHERE r.file_id = l.file_id AND (fields IS NULL OR len(fields) > len(names))) AS n_malformed
FROM layouts l
LEFT JOIN (SELECT file_id, string_agg(name, '|' ORDER BY name) AS colliding
           FROM collisions GROUP BY ALL) USING (file_id)
