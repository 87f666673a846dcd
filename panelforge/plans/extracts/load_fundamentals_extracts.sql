-- The kept features of the last valid downloaded line of each firm and date.
WITH texts AS (
    SELECT file_id, ord, cells, cells['cusip'] AS code, cells['date'] AS day_text,
           cells['ticker'] AS tic, cells['company_name'] AS conm, cells['gvkey'] AS firm
    FROM @extract_cells WHERE dataset = 'fundamentals'
), valid AS (
    SELECT file_id, ord, cells, @trimmed(code) AS cusip, @day_first_date(day_text) AS date,
           @trimmed(tic) AS ticker, @trimmed(conm) AS company_name, @trimmed(firm) AS gvkey
    FROM (SELECT * REPLACE (@text(code) AS code, @text(tic) AS tic, @text(conm) AS conm,
                            @text(firm) AS firm) FROM texts)
    WHERE date IS NOT NULL AND lower(cusip) NOT IN ('', 'nan')
), numbers AS (
    SELECT ord, feature, @number(cell) AS feature_value
    FROM (SELECT ord, unnest(map_keys(cells)) AS feature, unnest(map_values(cells)) AS cell
          FROM valid)
    WHERE feature NOT IN ('cusip', 'date', 'ticker', 'company_name', 'gvkey')
), kept AS (
    SELECT feature FROM numbers GROUP BY feature
    HAVING 5 * count(feature_value) >= (SELECT count(*) FROM valid)
), latest AS (
    SELECT *, (SELECT list(feature) FROM kept) AS features FROM valid
    QUALIFY row_number() OVER (PARTITION BY cusip, date ORDER BY file_id DESC, ord DESC) = 1
)
SELECT cusip, date, feature, feature_value, ticker, company_name, gvkey, file_id
FROM (SELECT *, unnest(features) AS feature FROM latest) LEFT JOIN numbers USING (ord, feature)
