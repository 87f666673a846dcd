-- A cell as a finite decimal number, or null.
nullif(nullif(TRY_CAST(regexp_extract($cell,
    '^[\t-\r\x{85}\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\t-\r\x{85}\pZ]*$', 1)
    AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
