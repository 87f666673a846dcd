-- Every sound line of the usable downloads, as a map from column name to text.
SELECT dataset, file_id, ord, map(list(name), list(fields[place])) AS cells
FROM @extract_records JOIN @check_extract_files USING (file_id)
JOIN @extract_columns USING (file_id)
WHERE usable AND len(fields) <= n_columns
GROUP BY ALL
