-- Every raw accounting report with clean names and converted cells.
SELECT ord,
       CASE WHEN lower(@trimmed(code)) NOT IN ('', 'nan') THEN @trimmed(code) END AS cusip,
       @day_first_date(data_date) AS date, @trimmed(tic) AS ticker, @trimmed(conm) AS company_name,
       @trimmed(gvkey) AS gvkey, @number(fyearq) AS fyearq, @number(fqtr) AS fqtr,
       @number(indfmt) AS indfmt, @number(curcdq) AS curcdq, @number(atq) AS atq,
       @number(ltq) AS ltq, @number(ceqq) AS ceqq, @number(cheq) AS cheq, @number(dlttq) AS dlttq,
       @number(sale_q) AS saleq, @number(cogs_q) AS cogsq, @number(niq) AS niq,
       @number(epspxq) AS epspxq, @number(cshoq) AS cshoq, @number(capxy) AS capxy,
       @number(xrdq) AS xrdq, @number(gdwlq) AS gdwlq, @number(spiq) AS spiq, @number(rcpq) AS rcpq,
       @number(uaptq) AS uaptq, @number(tiiq) AS tiiq, @number(bus_desc) AS busdesc
FROM (SELECT * REPLACE (@text(tic) AS tic, @text(conm) AS conm, @text(gvkey) AS gvkey),
             @text(cusip) AS code
      FROM firm_reports)
