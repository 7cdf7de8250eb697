SELECT item_id, change_id, order_id, product_id, customer_id, changed_at AS entered_at,
       CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(21, 2)) AS line_total
FROM (SELECT DISTINCT * FROM order_changes WHERE change_type = 'insert')
JOIN order_items USING (order_id)
JOIN products USING (product_id)
WHERE quantity <= 100
