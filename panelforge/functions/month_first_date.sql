-- A cell as a real day, reading 03/04/2020 as 4 March, or null.
list_transform(
    [regexp_extract($cell, '(?s)^[\t-\r\x{85}\pZ]*([\d/-]+)(?:[ T].*|[\t-\r\x{85}\pZ]*)$', 1)],
    lambda t: CASE
        WHEN regexp_matches(t, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?') THEN try_strptime(t, '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d{4}/\d\d?/\d\d?') THEN try_strptime(t, '%Y/%m/%d')
        WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
        WHEN regexp_full_match(t, '\d{4}-\d\d') THEN try_strptime(t, '%Y-%m')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
    END)[1]::DATE
