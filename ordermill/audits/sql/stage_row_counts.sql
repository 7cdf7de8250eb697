WITH ordered AS (FROM order_items JOIN shop_orders USING (order_id)),
priced AS (FROM ordered JOIN products USING (product_id)),
summary AS ${flagged_totals}
SELECT 'customers' AS stage, count(*) AS row_count FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'with_order', count(*) FROM ordered
UNION ALL SELECT 'with_product', count(*) FROM priced
UNION ALL SELECT 'not_cancelled', count(*) FROM priced WHERE status <> 'cancelled'
UNION ALL SELECT 'within_cap', count(*) FROM ${valid_lines}
UNION ALL SELECT 'summarised', count(DISTINCT customer_id) FROM ${valid_lines}
UNION ALL SELECT 'named', count(*) FROM summary
UNION ALL SELECT 'flagged', count(*) FROM summary WHERE is_outlier
