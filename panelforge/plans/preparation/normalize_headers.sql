-- The raw reports with their headers reduced to match keys.
SELECT * RENAME (data_date AS datadate, sale_q AS saleq, cogs_q AS cogsq, bus_desc AS busdesc)
FROM firm_reports
