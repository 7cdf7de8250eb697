SELECT item_id, order_id, product_id, quantity,
       CASE WHEN shop_orders.order_id IS NULL THEN 'unknown_order'
            WHEN products.product_id IS NULL THEN 'unknown_product'
            WHEN status = 'cancelled' THEN 'cancelled'
            WHEN quantity > 100 THEN 'over_cap'
            WHEN customers.customer_id IS NULL THEN 'unknown_customer' END AS reason,
       CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DOUBLE) AS line_total
FROM order_items
LEFT JOIN shop_orders USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN customers USING (customer_id)
WHERE reason IS NOT NULL
