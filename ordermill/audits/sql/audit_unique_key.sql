WITH keyed (table_name, column_name, key_value, whole_row) AS (
    SELECT 'raw_customers', 'customer_id', customer_id::VARCHAR, to_json(r) FROM raw_customers r
    UNION ALL
    SELECT 'raw_customers', 'email', email, to_json(r) FROM raw_customers r
    UNION ALL
    SELECT 'raw_products', 'product_id', product_id::VARCHAR, to_json(r) FROM raw_products r
    UNION ALL
    SELECT 'raw_orders', 'order_id', order_id::VARCHAR, to_json(r) FROM raw_orders r
    UNION ALL
    SELECT 'raw_order_items', 'item_id', item_id::VARCHAR, to_json(r) FROM raw_order_items r
)
SELECT table_name, column_name, key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
