-- Every raw stock row with clean names and converted cells.
SELECT ord, TRY_CAST(trunc(@number(permno)) AS BIGINT) AS stock_id, @text(hdrcusip) AS hdr_cusip,
       @text(cusip) AS cusip, @text(ticker) AS ticker, @text(tradingsymbol) AS tradingsymbol,
       @text(permco) AS firm_id, @text(siccd) AS siccd, @text(naics) AS naics,
       @month_first_date(mthcaldt) AS date, @number(mthret) AS stock_return,
       @number(sprtrn) AS mkt_return, abs(@number(mthprc)) AS price, @text(mthcap) AS mthcap,
       @text(securitynm) AS securitynm
FROM stock_monthly
