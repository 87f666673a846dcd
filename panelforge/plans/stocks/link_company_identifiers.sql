-- Companies, by passing the least stock id along links until nothing changes.
WITH RECURSIVE listings AS (
    SELECT DISTINCT stock_id, nullif(@trimmed(firm_id), '') AS firm,
           nullif(left(@trimmed(cusip), 8), '') AS code,
           nullif(left(@trimmed(hdr_cusip), 8), '') AS latest
    FROM @clean_stock_panel
), links AS (
    SELECT 's' || stock_id AS a, unnest(['f' || firm, 'c' || code, 'c' || latest]) AS b
    FROM listings
    UNION ALL
    SELECT DISTINCT 'c' || left(cusip, 8), 'g' || nullif(gvkey, '') FROM @clean_fundamentals
), neighbours AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM links WHERE b IS NOT NULL
), reached(node, company_id) USING KEY (node) AS (
    SELECT DISTINCT 's' || stock_id, stock_id FROM listings
    UNION ALL
    (SELECT n.b, min(r.company_id)
     FROM reached r JOIN neighbours n ON n.a = r.node LEFT JOIN recurring.reached k ON k.node = n.b
     WHERE k.company_id IS NULL OR r.company_id < k.company_id GROUP BY n.b)
)
SELECT TRY_CAST(node[2:] AS BIGINT) AS stock_id, company_id,
       count(*) FILTER (node LIKE 's%') OVER w AS n_stocks,
       count(*) FILTER (node LIKE 'c%') OVER w AS n_codes,
       count(*) FILTER (node LIKE 'g%') OVER w AS n_gvkeys
FROM reached WINDOW w AS (PARTITION BY company_id) QUALIFY node LIKE 's%'
