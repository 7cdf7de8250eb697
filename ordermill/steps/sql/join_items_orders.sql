SELECT order_id, item_id, product_id, quantity, customer_id, order_date, status
FROM order_items
JOIN shop_orders USING (order_id)
