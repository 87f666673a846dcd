-- The outcomes of each stock's very next calendar month.
WITH monthly AS @monthly_stock_panel
SELECT a.stock_id, a.month_end, b.stock_return AS next_return,
       b.stock_return - b.mkt_return AS next_excess_return,
       (next_excess_return > 0)::INTEGER AS beats_market
FROM monthly a
LEFT JOIN monthly b ON b.stock_id = a.stock_id AND b.month_end = last_day(a.month_end + 1)
