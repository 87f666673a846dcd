-- The keys that the feed adds to the stock panel, or revises in a number.
WITH earlier AS @clean_stock_panel
SELECT stock_id, date,
       CASE WHEN stock_id NOT IN (SELECT stock_id FROM earlier) THEN 'new_stock'
            WHEN o.stock_return IS NULL THEN 'new_date' ELSE 'revised' END AS change_kind,
       o.stock_return AS old_stock_return, n.stock_return AS new_stock_return,
       o.mkt_return AS old_mkt_return, n.mkt_return AS new_mkt_return,
       o.price AS old_price, n.price AS new_price
FROM @upsert_stock_panel n LEFT JOIN earlier o USING (stock_id, date)
WHERE o.stock_return IS DISTINCT FROM n.stock_return OR o.mkt_return IS DISTINCT FROM n.mkt_return
   OR o.price IS DISTINCT FROM n.price
