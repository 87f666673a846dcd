-- The fields of a CSV record without their quoting, or null if a quote is unclosed or misplaced.
CASE WHEN regexp_full_match($cell || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
    regexp_extract_all($cell || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
    lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END
