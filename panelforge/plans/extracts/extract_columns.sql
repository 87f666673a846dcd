-- The resolved name of every header of every download.
WITH aliases(dataset, name, match_keys) AS (VALUES
    ('stocks', 'stock_id', ['permno']),
    ('stocks', 'date', ['mthcaldt', 'date', 'month', 'caldt']),
    ('stocks', 'stock_return', ['mthret', 'ret', 'return', 'monthlyreturn']),
    ('stocks', 'mkt_return', ['sprtrn']),
    ('stocks', 'price', ['mthprc', 'prc', 'price']),
    ('stocks', 'ticker', ['ticker', 'tickersymbol']),
    ('stocks', 'tradingsymbol', ['tradingsymbol']),
    ('stocks', 'cusip', ['cusip']),
    ('stocks', 'hdr_cusip', ['hdrcusip']),
    ('stocks', 'firm_id', ['permco']),
    ('stocks', 'siccd', ['siccd']),
    ('stocks', 'naics', ['naics']),
    ('fundamentals', 'date', ['datadate', 'date', 'reportdate']),
    ('fundamentals', 'ticker', ['tic', 'ticker']),
    ('fundamentals', 'company_name', ['conm', 'companyname']),
    ('factors', 'factor_name', ['name', 'factor', 'factorname']),
    ('factors', 'date', ['date', 'month', 'mthcaldt']),
    ('factors', 'return', ['ret', 'return', 'factorreturn']),
    ('factors', 'n_stocks', ['nstocks', 'numberofstocks'])
), contents AS (
    SELECT *, nullif(regexp_replace(header_text, '^\x{feff}|\r$', '', 'g'), '') AS content
    FROM extract_files
), headers AS (
    SELECT file_id, dataset, unnest(fields) AS header, generate_subscripts(fields, 1) AS place
    FROM (SELECT *, @csv_fields(content) AS fields FROM contents)
), keyed AS (
    SELECT *, @trimmed(header) AS tidy, replace(replace(lower(tidy), ' ', ''), '_', '') AS match_key
    FROM headers
)
SELECT file_id, place,
       coalesce(a.name, CASE k.dataset WHEN 'fundamentals' THEN match_key ELSE tidy END) AS name
FROM keyed k LEFT JOIN aliases a ON a.dataset = k.dataset AND list_contains(match_keys, match_key)
