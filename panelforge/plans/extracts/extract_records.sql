-- The fields of every non-blank line.
SELECT file_id, ord, @csv_fields(content) AS fields
FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS content FROM extract_lines)
WHERE content <> ''
