-- The last valid downloaded line of each stock and date.
WITH stock_monthly AS (
    SELECT {file_id: file_id, line: ord} AS ord, cells['stock_id'] AS permno,
           cells['hdr_cusip'] AS hdrcusip, cells['cusip'] AS cusip, cells['ticker'] AS ticker,
           cells['tradingsymbol'] AS tradingsymbol, cells['firm_id'] AS permco,
           cells['siccd'] AS siccd, cells['naics'] AS naics, cells['date'] AS mthcaldt,
           cells['stock_return'] AS mthret, cells['mkt_return'] AS sprtrn, cells['price'] AS mthprc,
           '' AS mthcap, '' AS securitynm
    FROM @extract_cells WHERE dataset = 'stocks'
)
SELECT stock_id, date, stock_return, mkt_return, price, ticker, tradingsymbol, cusip, hdr_cusip,
       firm_id, siccd, naics, ord.file_id AS file_id, ord.line AS ord
FROM @unique_stock_rows
