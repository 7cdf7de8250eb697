SELECT order_items.*, category, unit_price FROM order_items JOIN products USING (product_id)
