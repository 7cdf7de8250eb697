WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'raw_orders', 'customer_id', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'raw_order_items', 'order_id', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'raw_order_items', 'product_id', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
)
SELECT *, count(*) AS row_count
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
