-- The raw stock rows under their clean column names.
SELECT ord, permno AS stock_id, hdrcusip AS hdr_cusip, cusip, ticker, tradingsymbol,
       permco AS firm_id, siccd, naics, mthcaldt AS date, mthret AS stock_return,
       sprtrn AS mkt_return, mthprc AS price, mthcap, securitynm
FROM stock_monthly
