-- Sold items with their order and product: not cancelled, and within the quantity cap.
SELECT item_id, order_id, product_id, quantity, customer_id, order_date, status, category,
       unit_price,
       CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(21, 2)) AS line_total
FROM order_items
JOIN shop_orders USING (order_id)
JOIN products USING (product_id)
WHERE quantity <= 100 AND status IS DISTINCT FROM 'cancelled'
