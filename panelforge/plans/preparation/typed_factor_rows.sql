-- Every raw factor row with clean names and converted cells.
SELECT ord, @text(market) AS market, @text(weighting) AS weighting, @text(factor) AS factor_name,
       @month_first_date(mthcaldt) AS date, @number(ret) AS "return", @number(n_stocks) AS n_stocks
FROM factor_monthly
